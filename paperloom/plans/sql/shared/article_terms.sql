-- Every occurrence of a term in an archived article's title or abstract.
SELECT
    id AS article_id,
    lower(unnest(regexp_extract_all(concat(title, ' ', abstract), '[\p{L}\p{N}]+'))) AS term
FROM articles_raw
