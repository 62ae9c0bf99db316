SELECT
    load_name,
    nullif(source, '') AS source,
    load_name <> 'keep' AS written,
    count(*) AS row_count,
    max(collected_at) AS newest_collected_at
FROM (SELECT *, unnest(['create', 'keep', 'recreate']) AS load_name FROM articles_raw)
WHERE load_name = 'recreate' OR processing_status = 'gold'
GROUP BY ALL
