-- uses: submitted
SELECT
    if(grouping(batch_id) = 1, 'all', 'batch') AS level,
    batch_id,
    count(*) FILTER (outcome = 'sent') AS sent,
    count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (outcome = 'skipped') AS skipped
FROM submitted
GROUP BY ROLLUP (batch_id)
