-- uses: dated_articles
SELECT list_name, rank::INTEGER AS rank, id, title, collected_at, publication_date
FROM (
    SELECT 'collected' AS list_name, row_number() OVER (ORDER BY collected_at DESC, id) AS rank, *
    FROM dated_articles
    WHERE collected_at IS NOT NULL
    UNION ALL
    SELECT 'published', row_number() OVER (ORDER BY publication_date DESC, id), *
    FROM dated_articles
    WHERE publication_date IS NOT NULL
)
WHERE rank <= 100
