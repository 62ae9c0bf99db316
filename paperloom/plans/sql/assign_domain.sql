-- uses: article_domains
SELECT id AS article_id, domain, coalesce(votes, 0) AS votes
FROM articles_raw LEFT JOIN article_domains ON id = article_id
