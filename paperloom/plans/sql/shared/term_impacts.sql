-- What each term adds to a cleaned article's BM25 score, rounded up to whole millionths.
-- uses: clean_articles
WITH words AS (
    SELECT id, unnest(regexp_extract_all(title || ' ' || abstract, '[\p{L}\p{N}]+')) AS word
    FROM clean_articles
), corpus AS (
    SELECT count(DISTINCT id) AS filled, count(*) / count(DISTINCT id) AS mean_length FROM words
), counts AS (
    SELECT
        lower(word) AS term,
        id AS article_id,
        count(*)::DOUBLE AS tf,
        sum(count(*)) OVER (PARTITION BY id)::DOUBLE AS length,
        count(*) OVER (PARTITION BY lower(word))::DOUBLE AS holding
    FROM words
    GROUP BY id, lower(word)
)
SELECT
    term,
    article_id,
    ceil(
        ln(1 + (filled - holding + 0.5) / (holding + 0.5))
            * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean_length)) * 1e6
    ) / 1e6 AS impact
FROM counts, corpus
