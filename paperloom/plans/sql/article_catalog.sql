-- uses: dated_articles, usable_vectors
SELECT
    id,
    source,
    title,
    publication_date,
    journal,
    coalesce(citations_count, 0) AS citations_count,
    id IN (SELECT article_id FROM usable_vectors) AS is_embedded
FROM dated_articles
WHERE title IS NOT NULL
    AND length(id) <= 255
    AND length(source) <= 50
    AND (journal IS NULL OR length(journal) <= 500)
