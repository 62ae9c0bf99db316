-- uses: submitted
SELECT message_id, nullif(id, '') AS article_id, outcome, reason FROM submitted
