-- uses: engaged, user_activity, profiles
WITH erased AS (
    SELECT id FROM app_users
    WHERE id IN (SELECT user_id FROM user_changes WHERE change_type = 'delete')
)
SELECT
    'popularity' AS summary,
    article_id AS id,
    (event_time AT TIME ZONE 'UTC')::DATE AS day,
    count(*) AS nombre_interactions,
    avg(rating) AS note_moyenne,
    count(DISTINCT user_id) AS nombre_utilisateurs
FROM engaged WHERE user_id NOT IN (SELECT id FROM erased)
GROUP BY article_id, day
UNION ALL BY NAME
SELECT 'user' AS summary, id, articles_lus, note_moyenne, derniere_activite
FROM user_activity WHERE id NOT IN (SELECT id FROM erased)
UNION ALL BY NAME
SELECT 'profile' AS summary, user_id AS id, articles_count, total_weight
FROM profiles WHERE user_id NOT IN (SELECT id FROM erased)
UNION ALL BY NAME
SELECT
    'job' AS summary,
    spark_job_id AS id,
    stage,
    status,
    logged_at AS last_at,
    status = 'running' AND logged_at < TIMESTAMPTZ '2025-06-30 23:00:00Z' AS stalled
FROM job_logs
WHERE spark_job_id IS NOT NULL
    AND logged_at >= TIMESTAMPTZ '2025-06-01 00:00:00Z'
    AND stage IN ('bronze', 'silver', 'gold')
    AND status IN ('running', 'success', 'error')
QUALIFY row_number() OVER (
    PARTITION BY spark_job_id
    ORDER BY logged_at DESC, stage <> 'gold', stage <> 'silver', status <> 'error', status <> 'success'
) = 1
