WITH known AS (
    SELECT keyword, count(DISTINCT id) AS articles
    FROM (SELECT id, unnest(keywords) AS keyword FROM articles_raw)
    GROUP BY ALL
), words AS (
    SELECT phrase, '  ' || lower(unnest(regexp_extract_all(phrase, '[\p{L}\p{N}]+'))) || ' ' AS word
    FROM (SELECT keyword AS phrase FROM known UNION SELECT query_text FROM search_queries)
), trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY phrase) AS size
    FROM (
        SELECT DISTINCT phrase, substr(word, unnest(range(1, length(word) - 1)), 3) AS trigram
        FROM words
    )
)
SELECT query_id, keyword, count(*) / (asked.size + offered.size - count(*)) AS similarity, articles
FROM search_queries
JOIN trigrams AS asked ON asked.phrase = query_text
JOIN trigrams AS offered ON offered.trigram = asked.trigram
JOIN known ON keyword = offered.phrase
GROUP BY query_id, keyword, articles, asked.size, offered.size
HAVING similarity >= 0.3
