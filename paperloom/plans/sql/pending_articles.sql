-- uses: usable_vectors
SELECT *
FROM (
    SELECT
        id,
        source,
        processing_status,
        collected_at,
        processing_status IS NULL OR processing_status = 'raw' AS needs_processing,
        id NOT IN (SELECT article_id FROM usable_vectors) AS needs_embedding
    FROM articles_raw
)
WHERE (needs_processing OR needs_embedding) AND processing_status IS DISTINCT FROM 'error'
