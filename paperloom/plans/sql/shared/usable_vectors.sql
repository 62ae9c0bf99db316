-- The article vectors of 768 finite values that are not all zero.
SELECT *
FROM article_vectors
WHERE len(embedding) = 768
    AND len(list_filter(embedding, lambda x: isfinite(x))) = 768
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
