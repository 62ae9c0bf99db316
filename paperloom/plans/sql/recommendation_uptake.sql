-- uses: engaged
WITH slots AS (
    SELECT
        *,
        unnest(results_ids) AS article_id,
        generate_subscripts(results_ids, 1)::INTEGER AS list_position
    FROM recommendation_logs
), credited AS (
    SELECT DISTINCT slots.id, list_position, true AS is_taken
    FROM engaged JOIN slots USING (user_id, article_id)
    WHERE logged_at < event_time AND event_time <= logged_at + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY engaged.id ORDER BY logged_at DESC, slots.id, list_position
    ) = 1
)
SELECT
    algorithm,
    list_position,
    count(*) AS shown,
    count(is_taken) AS taken,
    count(is_taken) / count(*) AS uptake
FROM slots LEFT JOIN credited USING (id, list_position)
WHERE article_id IS NOT NULL
GROUP BY ALL
