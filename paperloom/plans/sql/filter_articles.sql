-- uses: dated_articles
SELECT filter_name, id, source, publication_date, citations_count
FROM (
    SELECT 'recent_topics' AS filter_name, *
    FROM dated_articles
    WHERE list_has_any(keywords, ['genomics', 'machine learning'])
        AND publication_date >= DATE '2022-01-01'
    UNION ALL
    SELECT 'cited', *
    FROM dated_articles
    WHERE source IN ('pubmed', 's2orc') AND doi <> '' AND citations_count BETWEEN 5 AND 500
    UNION ALL
    SELECT 'embedded_preprints', *
    FROM dated_articles
    WHERE journal = 'arXiv preprint'
        AND list_has_any(arxiv_categories, ['cs.LG', 'q-bio.GN'])
        AND publication_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
        AND id IN (SELECT article_id FROM article_vectors WHERE embedding_model = 'biobert')
)
