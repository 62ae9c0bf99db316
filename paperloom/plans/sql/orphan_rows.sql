SELECT *
FROM (
    SELECT 'interactions' AS table_name, id, user_id FROM interactions
    UNION ALL SELECT 'login_sessions', id, user_id FROM login_sessions
    UNION ALL SELECT 'recommendation_logs', id, user_id FROM recommendation_logs
)
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users)
