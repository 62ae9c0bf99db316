-- Each archived article's distinct keywords, lowercased and stripped.
SELECT DISTINCT
    article_id,
    lower(regexp_replace(listed, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'))
        AS keyword
FROM (SELECT id AS article_id, unnest(keywords) AS listed FROM articles_raw)
WHERE keyword <> ''
