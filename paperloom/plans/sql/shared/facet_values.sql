-- The distinct values of each archived article's browsing fields.
SELECT DISTINCT *
FROM (
    SELECT id, 'source' AS facet, source AS facet_value FROM articles_raw
    UNION ALL SELECT id, 'journal', journal FROM articles_raw
    UNION ALL SELECT id, 'title', title FROM articles_raw WHERE length(title) <= 512
    UNION ALL SELECT id, 'authors', unnest(authors) FROM articles_raw
    UNION ALL SELECT id, 'keywords', unnest(keywords) FROM articles_raw
    UNION ALL SELECT id, 'mesh_terms', unnest(mesh_terms) FROM articles_raw
    UNION ALL SELECT id, 'arxiv_categories', unnest(arxiv_categories) FROM articles_raw
)
WHERE facet_value IS NOT NULL
