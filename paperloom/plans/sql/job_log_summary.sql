SELECT
    spark_job_id,
    stage,
    count(*) AS entries,
    count(*) FILTER (status = 'running') AS running,
    count(*) FILTER (status = 'success') AS successes,
    count(*) FILTER (status = 'error') AS errors,
    min(logged_at) AS first_at,
    max(logged_at) AS last_at,
    last(status ORDER BY logged_at, status = 'error', status = 'success')
        FILTER (logged_at IS NOT NULL AND status IN ('running', 'success', 'error')) AS last_status
FROM (SELECT DISTINCT * FROM job_logs)
GROUP BY ALL
