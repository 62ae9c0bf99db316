-- uses: clean_keywords, term_impacts
WITH scores AS (
    SELECT id AS article_id, hit.article_id AS neighbour_id, sum(impact) AS score
    FROM clean_keywords JOIN term_impacts AS hit USING (term)
    WHERE id <> hit.article_id
    GROUP BY id, hit.article_id
)
SELECT
    article_id,
    neighbour_id,
    row_number() OVER (PARTITION BY article_id ORDER BY round(score, 6) DESC, neighbour_id)::INTEGER
        AS rank,
    score
FROM scores
QUALIFY rank <= 10
