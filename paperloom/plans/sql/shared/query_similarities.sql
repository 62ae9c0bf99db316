-- The cosine of every usable query vector with every usable article vector of its model.
-- uses: usable_vectors
WITH usable_queries AS MATERIALIZED (
    SELECT *
    FROM search_queries
    WHERE len(query_vector) = 768
        AND len(list_filter(query_vector, lambda x: isfinite(x))) = 768
        AND len(list_filter(query_vector, lambda x: x <> 0)) > 0
)
SELECT
    query_id,
    article_id,
    list_cosine_similarity(query_vector::DOUBLE[], embedding::DOUBLE[]) AS similarity
FROM usable_queries JOIN usable_vectors USING (embedding_model)
