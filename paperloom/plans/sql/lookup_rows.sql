WITH period AS (
    SELECT TIMESTAMPTZ '2025-06-29 12:00:00Z' AS since, TIMESTAMPTZ '2025-06-30 12:00:00Z' AS until
), requests AS (
    SELECT user_id, results_ids
    FROM recommendation_logs, period
    WHERE logged_at >= since AND logged_at < until
), shown AS (
    SELECT user_id, unnest(results_ids) AS article_id FROM requests
)
SELECT 'article' AS lookup, id AS row_id, title AS detail, collected_at AS row_time
FROM articles_raw WHERE id IN (SELECT article_id FROM shown)
UNION ALL
SELECT 'reader', id, action_type, event_time
FROM interactions WHERE user_id IN (SELECT user_id FROM requests)
UNION ALL
SELECT 'reader_article', id, action_type, event_time
FROM interactions SEMI JOIN shown USING (user_id, article_id)
UNION ALL
SELECT 'events', id, action_type, event_time
FROM interactions, period WHERE event_time >= since AND event_time < until
UNION ALL
SELECT 'logs', spark_job_id, status, logged_at
FROM job_logs, period WHERE logged_at >= since AND logged_at < until
