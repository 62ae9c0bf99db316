-- All of each reader's unused candidates, ranked by weight times similarity.
-- uses: pair_weights, neighbours
WITH scores AS (
    SELECT user_id, neighbour_id AS article_id, sum(weight * similarity) AS score
    FROM pair_weights JOIN neighbours USING (article_id)
    GROUP BY user_id, neighbour_id
)
SELECT
    user_id,
    article_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, article_id)::INTEGER
        AS rank,
    score
FROM scores ANTI JOIN pair_weights USING (user_id, article_id)
