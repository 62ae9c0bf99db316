SELECT 'articles_raw' AS table_name, count(*) AS row_count, max(collected_at) AS newest_at
FROM articles_raw
UNION ALL SELECT 'article_vectors', count(*), max(computed_at) FROM article_vectors
UNION ALL SELECT 'app_users', count(*), max(created_at) FROM app_users
UNION ALL SELECT 'interactions', count(*), max(event_time) FROM interactions
UNION ALL SELECT 'login_sessions', count(*), max(created_at) FROM login_sessions
UNION ALL SELECT 'recommendation_logs', count(*), max(logged_at) FROM recommendation_logs
UNION ALL SELECT 'job_logs', count(*), max(logged_at) FROM job_logs
