-- uses: query_similarities
SELECT
    query_id,
    article_id,
    row_number() OVER (
        PARTITION BY query_id ORDER BY round(similarity, 6) DESC, article_id
    )::INTEGER AS rank,
    similarity
FROM query_similarities
QUALIFY rank <= 10
