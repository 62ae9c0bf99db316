-- uses: split_ratings
WITH predicted AS (
    SELECT
        *,
        avg(rating) FILTER (NOT is_test) OVER () AS overall,
        avg(rating) FILTER (NOT is_test) OVER (PARTITION BY user_id) AS by_user,
        avg(rating) FILTER (NOT is_test) OVER (PARTITION BY article_id) AS by_article
    FROM split_ratings
    QUALIFY is_test
), misses AS (
    SELECT 'global_mean' AS predictor, overall - rating AS miss FROM predicted
    UNION ALL SELECT 'user_mean', by_user - rating FROM predicted
    UNION ALL SELECT 'article_mean', coalesce(by_article, overall) - rating FROM predicted
    UNION ALL SELECT unnest(['global_mean', 'user_mean', 'article_mean']), NULL
)
SELECT predictor, count(miss) AS ratings, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM misses
GROUP BY ALL
