-- The archive with a typed publication date.
SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(publication_date, '\d{4}(-\d\d){0,2}') AND publication_date >= '0001'
            THEN TRY_CAST(left(publication_date || '-01-01', 10) AS DATE)
        WHEN regexp_full_match(publication_date, '\d{5,14}')
            THEN epoch_ms(TRY_CAST(publication_date AS BIGINT))::DATE
    END AS publication_date
)
FROM articles_raw
