-- uses: submitted
SELECT
    id,
    min(message_id) AS message_id,
    first(title ORDER BY message_id) AS title,
    first(sent_at ORDER BY message_id) AS first_sent_at,
    max(sent_at) AS last_sent_at,
    count(*) AS copies,
    count(DISTINCT msg_value) AS variants
FROM submitted
WHERE id <> ''
GROUP BY id
