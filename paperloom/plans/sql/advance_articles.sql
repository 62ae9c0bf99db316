-- uses: clean_articles, usable_vectors
SELECT
    id,
    processing_status AS old_status,
    CASE
        WHEN processing_status NOT IN ('raw', 'silver') THEN processing_status
        WHEN id NOT IN (SELECT id FROM clean_articles) THEN 'error'
        WHEN id IN (SELECT article_id FROM usable_vectors) THEN 'gold'
        ELSE 'silver'
    END AS new_status,
    processing_status IS NULL OR processing_status IN ('raw', 'silver') AS picked
FROM articles_raw
