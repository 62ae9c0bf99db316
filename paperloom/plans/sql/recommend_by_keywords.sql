-- uses: pair_weights, clean_keywords, term_impacts
WITH tastes AS (
    SELECT user_id, term, sum(weight) AS liking
    FROM pair_weights JOIN clean_keywords ON article_id = id
    GROUP BY user_id, term
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(liking, 6) DESC, term) <= 10
), recent AS (
    SELECT user_id, article_id
    FROM pair_weights
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_at DESC, article_id) <= 20
), scores AS (
    SELECT user_id, article_id, sum(liking * impact) AS score
    FROM tastes JOIN term_impacts USING (term)
    GROUP BY user_id, article_id
)
SELECT
    user_id,
    article_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, article_id)::INTEGER
        AS rank,
    score
FROM scores ANTI JOIN recent USING (user_id, article_id)
QUALIFY rank <= 10
