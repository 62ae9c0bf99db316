-- uses: clean_articles, clean_keywords, article_domains, usable_vectors, query_terms
WITH gold AS (
    SELECT id, domain, embedding_model
    FROM clean_articles
    JOIN usable_vectors ON id = usable_vectors.article_id
    LEFT JOIN article_domains ON id = article_domains.article_id
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY computed_at DESC NULLS LAST, embedding_model
    ) = 1
), selected AS (
    SELECT 'all' AS selection, NULL::BIGINT AS query_id, id FROM gold
    UNION
    SELECT 'domain_model', NULL, id
    FROM gold
    WHERE domain IN ('genomics', 'machine learning') AND embedding_model = 'biobert'
    UNION
    SELECT 'keyword', query_id, id
    FROM gold JOIN clean_keywords USING (id) JOIN query_terms USING (term)
), facets AS (
    SELECT id, 'domain' AS facet, domain AS facet_value FROM gold WHERE domain IS NOT NULL
    UNION ALL
    SELECT id, 'embedding_model', embedding_model FROM gold
    UNION ALL
    SELECT id, 'keywords_extracted', term FROM clean_keywords
)
SELECT selection, query_id, facet, facet_value, count(*) AS articles, total_hits
FROM (SELECT *, count(*) OVER (PARTITION BY selection, query_id) AS total_hits FROM selected)
JOIN facets USING (id)
GROUP BY ALL
