-- Each article's 50 nearest others by the cosine of their readers' weights.
-- uses: pair_weights
WITH entries AS (
    SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY article_id)) AS norm FROM pair_weights
), similarities AS (
    SELECT
        a.article_id,
        b.article_id AS neighbour_id,
        sum(a.weight * b.weight) / max(a.norm * b.norm) AS similarity,
        count(*) AS shared_users
    FROM entries AS a JOIN entries AS b ON a.user_id = b.user_id AND a.article_id <> b.article_id
    GROUP BY ALL
)
SELECT
    article_id,
    neighbour_id,
    row_number() OVER (
        PARTITION BY article_id ORDER BY round(similarity, 6) DESC, neighbour_id
    )::INTEGER AS rank,
    similarity,
    shared_users
FROM similarities
QUALIFY rank <= 50
