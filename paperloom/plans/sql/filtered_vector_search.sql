-- uses: query_similarities, dated_articles
SELECT
    query_id,
    article_id,
    row_number() OVER (
        PARTITION BY query_id ORDER BY round(similarity, 6) DESC, article_id
    )::INTEGER AS rank,
    similarity,
    title,
    publication_date
FROM query_similarities JOIN dated_articles ON article_id = id
WHERE source IN ('pubmed', 'arxiv') AND publication_date >= DATE '2023-01-01'
QUALIFY rank <= 10
