-- The domain with the most votes, for each article that has any.
-- uses: normal_keywords
SELECT article_id, domain, count(DISTINCT keyword)::INTEGER AS votes
FROM normal_keywords JOIN domain_terms ON keyword = lower(
    regexp_replace(term, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')
)
GROUP BY article_id, domain
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY votes DESC, domain) = 1
