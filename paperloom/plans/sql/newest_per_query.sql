-- uses: watched_hits
SELECT
    query_id,
    article_id,
    row_number() OVER (
        PARTITION BY query_id ORDER BY publication_date DESC NULLS LAST, article_id
    )::INTEGER AS rank,
    publication_date,
    count(*) OVER (PARTITION BY query_id) AS total_matches
FROM watched_hits
QUALIFY rank <= 50
