-- uses: clean_articles, clean_keywords, query_terms
WITH occurrences AS (
    SELECT id, 3 AS weight, lower(unnest(regexp_extract_all(title, '[\p{L}\p{N}]+'))) AS term
    FROM clean_articles
    UNION ALL
    SELECT id, 2, term FROM clean_keywords
    UNION ALL
    SELECT id, 1, lower(unnest(regexp_extract_all(abstract, '[\p{L}\p{N}]+'))) FROM clean_articles
)
SELECT
    query_id,
    id AS article_id,
    row_number() OVER (PARTITION BY query_id ORDER BY sum(weight) DESC, id)::INTEGER AS rank,
    sum(weight)::BIGINT AS score
FROM occurrences JOIN query_terms USING (term)
GROUP BY query_id, id
QUALIFY rank <= 10
