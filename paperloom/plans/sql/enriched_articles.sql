-- uses: clean_articles, clean_keywords, article_domains, usable_vectors
SELECT
    id,
    source,
    title AS title_clean,
    coalesce(extracted, []) AS keywords_extracted,
    domain,
    embedding_model,
    len(embedding)::INTEGER AS embedding_dims,
    computed_at AS embedding_computed_at
FROM clean_articles
LEFT JOIN (SELECT id, list(term ORDER BY rank) AS extracted FROM clean_keywords GROUP BY id) USING (id)
LEFT JOIN article_domains ON id = article_domains.article_id
LEFT JOIN usable_vectors ON id = usable_vectors.article_id
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY computed_at DESC NULLS LAST, embedding_model
) = 1
