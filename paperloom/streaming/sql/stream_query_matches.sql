-- uses: submitted, query_terms
WITH preprints AS (
    SELECT
        *,
        [lower(word) FOR word IN regexp_extract_all(concat(title, ' ', abstract), '[\p{L}\p{N}]+')]
            AS held
    FROM submitted
    WHERE reason = '' AND list_has_any(
        doc ->> '$.arxiv_categories[*]', ['cs.LG', 'q-bio.GN', 'q-bio.BM', 'cs.AI', 'stat.ML']
    )
)
SELECT query_id, id AS article_id, min(message_id) AS message_id, arg_min(title, message_id) AS title
FROM preprints
JOIN (SELECT query_id, list(term) AS wanted FROM query_terms GROUP BY ALL)
    ON list_has_all(held, wanted)
GROUP BY query_id, id
