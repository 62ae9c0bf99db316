-- uses: pair_weights
SELECT
    user_id,
    article_id,
    weight,
    first_at,
    if(
        row_number() OVER (PARTITION BY user_id ORDER BY first_at DESC NULLS LAST, article_id DESC)
            <= count(*) OVER (PARTITION BY user_id) // 5,
        'test',
        'train'
    ) AS split
FROM pair_weights
