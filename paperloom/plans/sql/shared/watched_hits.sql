-- The full matches that lie in a watched category.
-- uses: full_matches, dated_articles
SELECT query_id, article_id, publication_date
FROM full_matches JOIN dated_articles ON article_id = id
WHERE list_has_any(arxiv_categories, ['cs.LG', 'q-bio.GN', 'q-bio.BM', 'cs.AI', 'stat.ML'])
