WITH timed AS (
    SELECT 'job_logs' AS table_name, logged_at AS written_at, 2592000 AS lifetime FROM job_logs
    UNION ALL
    SELECT 'topic_messages', sent_at, 168 * 3600 FROM topic_messages
), judged AS (
    SELECT *, written_at + to_seconds(lifetime) < TIMESTAMPTZ '2025-07-01 00:00:00Z' AS is_old
    FROM timed
)
SELECT
    table_name,
    (written_at AT TIME ZONE 'UTC')::DATE AS day,
    count(*) FILTER (is_old IS NOT true) AS kept,
    count(*) FILTER (is_old) AS expired
FROM judged
GROUP BY ALL
