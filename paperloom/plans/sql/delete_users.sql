WITH erased AS (
    SELECT id FROM app_users INTERSECT SELECT user_id FROM user_changes WHERE change_type = 'delete'
)
SELECT 'app_users' AS table_name, id, id AS user_id FROM app_users WHERE id NOT IN (FROM erased)
UNION ALL
SELECT 'interactions', id, user_id FROM interactions WHERE user_id NOT IN (FROM erased)
UNION ALL
SELECT 'login_sessions', id, user_id FROM login_sessions WHERE user_id NOT IN (FROM erased)
UNION ALL
SELECT 'recommendation_logs', id, if(user_id IN (FROM erased), NULL, user_id)
FROM recommendation_logs
