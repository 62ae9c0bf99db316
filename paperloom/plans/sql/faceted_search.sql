-- uses: full_matches, facet_values
WITH hits AS (
    SELECT *, count(*) OVER (PARTITION BY query_id) AS total_hits FROM full_matches
)
SELECT
    query_id,
    facet,
    facet_value,
    row_number() OVER (PARTITION BY query_id, facet ORDER BY count(*) DESC, facet_value)::INTEGER
        AS rank,
    count(*) AS articles,
    total_hits
FROM hits JOIN facet_values ON article_id = id
WHERE facet IN ('source', 'journal', 'authors', 'keywords')
GROUP BY query_id, facet, facet_value, total_hits
QUALIFY rank <= 10
