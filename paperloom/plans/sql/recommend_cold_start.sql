-- uses: engaged
WITH candidates AS (
    SELECT article_id, keywords, count(*) AS popularity
    FROM engaged JOIN articles_raw ON article_id = articles_raw.id
    GROUP BY ALL
)
SELECT id AS user_id, best.*
FROM app_users, LATERAL (
    SELECT
        article_id,
        row_number() OVER (ORDER BY in_domain DESC, popularity DESC, article_id)::INTEGER AS rank,
        in_domain,
        popularity
    FROM (SELECT *, coalesce(list_has_any(keywords, domaines), false) AS in_domain FROM candidates)
    QUALIFY rank <= 10
) AS best
WHERE id NOT IN (SELECT user_id FROM engaged)
