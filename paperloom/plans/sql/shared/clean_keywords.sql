-- The five most distinctive terms of each cleaned article.
-- uses: clean_articles
WITH counts AS (
    SELECT id, lower(word) AS term, count(*) AS tf
    FROM (
        SELECT id, unnest(regexp_extract_all(title || ' ' || abstract, '[\p{L}\p{N}]+')) AS word
        FROM clean_articles
    )
    GROUP BY ALL
), scores AS (
    SELECT
        *,
        tf * ln((SELECT count(*) + 1 FROM clean_articles) / (count(*) OVER (PARTITION BY term) + 1))
            AS score
    FROM counts
)
SELECT id, term, row_number() OVER (PARTITION BY id ORDER BY round(score, 6) DESC, term) AS rank
FROM scores
QUALIFY rank <= 5
