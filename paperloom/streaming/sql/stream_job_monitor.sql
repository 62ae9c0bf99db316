SELECT
    spark_job_id,
    stage,
    status,
    logged_at AS last_at,
    status = 'running' AND logged_at < TIMESTAMPTZ '2025-06-30 23:00:00Z' AS stalled
FROM job_logs
WHERE spark_job_id IS NOT NULL
    AND logged_at IS NOT NULL
    AND stage IN ('bronze', 'silver', 'gold')
    AND status IN ('running', 'success', 'error')
QUALIFY row_number() OVER (
    PARTITION BY spark_job_id
    ORDER BY logged_at DESC, stage <> 'gold', stage <> 'silver', status <> 'error', status <> 'success'
) = 1
