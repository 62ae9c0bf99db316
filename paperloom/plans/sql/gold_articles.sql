-- uses: clean_articles, usable_vectors
SELECT
    id,
    source,
    title,
    doi,
    embedding_model,
    768 AS embedding_dims,
    computed_at AS embedding_computed_at,
    embedding
FROM clean_articles JOIN usable_vectors ON id = article_id
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY computed_at DESC NULLS LAST, embedding_model
) = 1
