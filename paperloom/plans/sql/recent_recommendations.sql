SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY logged_at DESC NULLS LAST, id)::INTEGER AS rank,
    id,
    algorithm,
    results_ids,
    logged_at
FROM recommendation_logs
WHERE user_id IS NOT NULL
QUALIFY rank <= 3
