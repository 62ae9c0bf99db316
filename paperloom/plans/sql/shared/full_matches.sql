-- The archived articles that hold every term of a query.
-- uses: query_terms, article_terms
SELECT query_id, article_id
FROM query_terms AS asked JOIN article_terms USING (term)
GROUP BY query_id, article_id
HAVING count(DISTINCT term) = (SELECT count(*) FROM query_terms WHERE query_id = asked.query_id)
