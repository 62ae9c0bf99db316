WITH findings AS (
    SELECT 'app_users' AS table_name, id AS row_key, unnest([
        if(count(id) OVER (PARTITION BY id) > 1, 'unique:id', NULL),
        if(count(email) OVER (PARTITION BY email) > 1, 'unique:email', NULL),
        if(email IS NULL, 'not_null:email', NULL),
        if(nom IS NULL, 'not_null:nom', NULL),
        if(length(email) > 255, 'max_length:email', NULL),
        if(length(nom) > 255, 'max_length:nom', NULL),
        if(length(prenom) > 255, 'max_length:prenom', NULL),
        if(length(institution) > 500, 'max_length:institution', NULL)
    ]) AS violation FROM app_users
    UNION ALL
    SELECT 'interactions', id, unnest([
        if(count(id) OVER (PARTITION BY id) > 1, 'unique:id', NULL),
        if(user_id IS NULL, 'not_null:user_id', NULL),
        if(article_id IS NULL, 'not_null:article_id', NULL),
        if(action_type IS NULL, 'not_null:action_type', NULL),
        if(length(article_id) > 255, 'max_length:article_id', NULL),
        if(length(action_type) > 50, 'max_length:action_type', NULL),
        if(length(recommended_by) > 50, 'max_length:recommended_by', NULL),
        if(rating NOT BETWEEN 1 AND 5, 'range:rating', NULL)
    ]) FROM interactions
    UNION ALL
    SELECT 'login_sessions', id, unnest([
        if(count(id) OVER (PARTITION BY id) > 1, 'unique:id', NULL),
        if(count(token) OVER (PARTITION BY token) > 1, 'unique:token', NULL),
        if(user_id IS NULL, 'not_null:user_id', NULL),
        if(token IS NULL, 'not_null:token', NULL),
        if(expires_at IS NULL, 'not_null:expires_at', NULL)
    ]) FROM login_sessions
    UNION ALL
    SELECT 'recommendation_logs', id, unnest([
        if(count(id) OVER (PARTITION BY id) > 1, 'unique:id', NULL),
        if(results_ids IS NULL, 'not_null:results_ids', NULL),
        if(algorithm IS NULL, 'not_null:algorithm', NULL),
        if(length(algorithm) > 50, 'max_length:algorithm', NULL),
        if(length(embedding_model) > 100, 'max_length:embedding_model', NULL)
    ]) FROM recommendation_logs
    UNION ALL
    SELECT 'articles_raw', id, unnest([
        if(count(id) OVER (PARTITION BY id) > 1, 'unique:id', NULL),
        if(source IS NULL, 'not_null:source', NULL),
        if(title IS NULL, 'not_null:title', NULL),
        if(length(id) > 255, 'max_length:id', NULL),
        if(length(source) > 50, 'max_length:source', NULL),
        if(length(journal) > 500, 'max_length:journal', NULL)
    ]) FROM articles_raw
    UNION ALL
    SELECT 'article_vectors', article_id || '/' || embedding_model, 'size:embedding'
    FROM article_vectors
    WHERE len(embedding) <> 768
)
SELECT * FROM findings WHERE violation IS NOT NULL
