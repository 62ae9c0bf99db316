-- uses: engaged
WITH per_reader AS (
    SELECT article_id, user_id, count(*) AS events, sum(rating) AS stars, count(rating) AS ratings
    FROM engaged
    GROUP BY ALL
)
SELECT
    article_id,
    sum(events)::BIGINT AS nombre_interactions,
    sum(stars) / sum(ratings) AS note_moyenne,
    count(*) AS nombre_utilisateurs
FROM per_reader
GROUP BY ALL
ORDER BY nombre_interactions DESC, article_id
