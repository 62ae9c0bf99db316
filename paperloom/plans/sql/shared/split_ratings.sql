-- The latest rating of each reader and article; the last fifth of a reader's are held out.
WITH latest AS (
    SELECT *
    FROM interactions
    WHERE rating IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, article_id ORDER BY event_time DESC NULLS LAST, id DESC
    ) = 1
)
SELECT
    user_id,
    article_id,
    rating,
    row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC NULLS LAST, article_id DESC)
        <= count(*) OVER (PARTITION BY user_id) // 5 AS is_test
FROM latest
