-- The summed weight and the first and last time of each reader and article.
SELECT
    user_id,
    article_id,
    sum(points) AS weight,
    min(event_time) AS first_at,
    max(event_time) AS last_at
FROM (
    SELECT
        *,
        CASE
            WHEN action_type = 'read' THEN 1
            WHEN action_type = 'download' THEN 2
            WHEN action_type = 'bookmark' THEN 3
            WHEN action_type = 'rating' AND rating BETWEEN 1 AND 5 THEN rating
        END AS points
    FROM interactions
)
WHERE points IS NOT NULL
GROUP BY ALL
