-- uses: submitted
SELECT id, source, title, collected_at, NULL::BIGINT AS message_id FROM articles_raw
UNION ALL
SELECT
    id,
    source,
    title,
    CASE
        WHEN regexp_full_match(collected_at, '\d{4}-\d\d-\d\dT[\d:.]+')
            THEN TRY_CAST(collected_at AS TIMESTAMP) AT TIME ZONE 'UTC'
        WHEN regexp_full_match(collected_at, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN TRY_CAST(collected_at AS TIMESTAMPTZ)
    END,
    message_id
FROM submitted ANTI JOIN articles_raw USING (id)
WHERE reason = ''
QUALIFY message_id = min(message_id) OVER (PARTITION BY id)
