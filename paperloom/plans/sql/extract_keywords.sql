-- uses: article_terms
WITH scores AS (
    SELECT
        article_id,
        term AS keyword,
        count(*)
            * ln((SELECT count(*) + 1 FROM articles_raw) / (count(*) OVER (PARTITION BY term) + 1))
            AS score
    FROM article_terms
    GROUP BY article_id, term
)
SELECT
    article_id,
    keyword,
    row_number() OVER (PARTITION BY article_id ORDER BY round(score, 6) DESC, keyword)::INTEGER
        AS rank,
    score
FROM scores
QUALIFY rank <= 5
