-- uses: engaged
WITH judged AS (
    SELECT logs.*, list(DISTINCT article_id) AS relevant
    FROM recommendation_logs AS logs JOIN engaged
        ON logs.user_id = engaged.user_id
        AND event_time > logged_at
        AND event_time <= logged_at + INTERVAL 168 HOUR
    GROUP BY ALL
), cut AS (
    SELECT
        *,
        list_filter(
            list_transform(relevant, lambda article: list_position(results_ids, article)),
            lambda place: place <= k_value
        ) AS hits
    FROM (SELECT *, unnest([5, 10, 20]) AS k_value FROM judged)
), scored AS (
    SELECT
        *,
        len(hits) / k_value AS p,
        len(hits) / len(relevant) AS r,
        list_sum([1 / log2(place + 1) FOR place IN hits]) AS gain,
        list_sum([1 / log2(place + 2) FOR place IN range(least(k_value, len(relevant)))]) AS ideal
    FROM cut
)
SELECT
    algorithm,
    embedding_model,
    alpha_value,
    k_value,
    count(*) AS lists,
    count(DISTINCT user_id) AS num_users,
    avg(p) AS precision_at_k,
    avg(r) AS recall_at_k,
    avg(coalesce(gain, 0) / ideal) AS ndcg_at_k,
    avg(if(p > 0, 2 * p * r / (p + r), 0)) AS f1_score
FROM scored
GROUP BY ALL
