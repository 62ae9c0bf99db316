-- The distinct terms of each query.
SELECT DISTINCT query_id, lower(unnest(regexp_extract_all(query_text, '[\p{L}\p{N}]+'))) AS term
FROM search_queries
