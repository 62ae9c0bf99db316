-- uses: query_terms
WITH texts AS (
    SELECT id, title AS content, 3 AS weight FROM articles_raw
    UNION ALL SELECT id, unnest(keywords), 2 FROM articles_raw
    UNION ALL SELECT id, abstract, 1 FROM articles_raw
), occurrences AS (
    SELECT id, weight, lower(unnest(regexp_extract_all(content, '[\p{L}\p{N}]+'))) AS term FROM texts
)
SELECT
    query_id,
    id AS article_id,
    row_number() OVER (PARTITION BY query_id ORDER BY sum(weight) DESC, id)::INTEGER AS rank,
    sum(weight)::BIGINT AS score
FROM occurrences JOIN query_terms USING (term)
GROUP BY query_id, id
QUALIFY rank <= 10
