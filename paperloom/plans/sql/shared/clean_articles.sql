-- The valid archived articles with cleaned texts.
-- uses: dated_articles
WITH collapsed AS (
    SELECT * REPLACE (
        trim(regexp_replace(title, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS title,
        trim(regexp_replace(abstract, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS abstract
    )
    FROM dated_articles
    WHERE id <> '' AND source IN ('pubmed', 'arxiv', 's2orc', 'manual') AND collected_at IS NOT NULL
)
SELECT * REPLACE (
    regexp_replace(title, '[[:cntrl:]]', '', 'g') AS title,
    regexp_replace(coalesce(abstract, ''), '[[:cntrl:]]', '', 'g') AS abstract
)
FROM collapsed
WHERE regexp_matches(collapsed.title, '[^ [:cntrl:]]')
