WITH lists AS (
    SELECT poll_id, query_text, TRY_CAST(search_json AS JSON) ->> '$.esearchresult.idlist[*]' AS ids
    FROM polls
    WHERE source = 'pubmed'
)
SELECT *
FROM (
    SELECT poll_id, generate_subscripts(ids, 1)::INTEGER AS rank, query_text, unnest(ids) AS pmid
    FROM lists
)
WHERE pmid IS NOT NULL
