SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC NULLS LAST, id)::INTEGER
        AS rank,
    id,
    article_id,
    action_type,
    event_time
FROM interactions
QUALIFY rank <= 20
