-- uses: engaged
WITH recent AS (
    SELECT user_id, list(article_id ORDER BY last_at DESC NULLS LAST, article_id)[:20] AS ids
    FROM (SELECT user_id, article_id, max(event_time) AS last_at FROM engaged GROUP BY ALL)
    GROUP BY user_id
)
SELECT id, user_id, kept_ids, (listed - len(kept_ids))::INTEGER AS removed
FROM (
    SELECT
        id,
        user_id,
        list_filter(results_ids, lambda x: NOT list_contains(coalesce(ids, []), x)) AS kept_ids,
        len(results_ids) AS listed
    FROM recommendation_logs LEFT JOIN recent USING (user_id)
)
