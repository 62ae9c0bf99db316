-- Each reader's weighted mean of the usable biobert vectors of their articles.
-- uses: pair_weights, usable_vectors
WITH used AS (
    SELECT * FROM pair_weights JOIN usable_vectors USING (article_id) WHERE embedding_model = 'biobert'
), components AS (
    SELECT
        user_id,
        place,
        count(*)::INTEGER AS articles_count,
        sum(weight) AS total_weight,
        max(last_at) AS last_event_at,
        sum(weight * component) / sum(weight) AS mean
    FROM (
        SELECT user_id, weight, last_at, unnest(range(768)) AS place, unnest(embedding) AS component
        FROM used
    )
    GROUP BY ALL
)
SELECT
    user_id,
    max(articles_count) AS articles_count,
    max(total_weight) AS total_weight,
    max(last_event_at) AS last_event_at,
    list(mean ORDER BY place) AS profile_vector
FROM components
GROUP BY ALL
