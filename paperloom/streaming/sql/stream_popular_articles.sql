-- uses: engaged
SELECT
    (event_time AT TIME ZONE 'UTC')::DATE AS day,
    article_id,
    count(*) AS nombre_interactions,
    avg(rating) AS note_moyenne,
    count(DISTINCT user_id) AS nombre_utilisateurs
FROM engaged
GROUP BY ALL
