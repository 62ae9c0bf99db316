-- uses: submitted
WITH winners AS (
    SELECT *
    FROM submitted
    WHERE reason = ''
    QUALIFY message_id = max(message_id) OVER (PARTITION BY id)
)
SELECT
    id,
    source,
    title,
    journal,
    citations_count,
    collected_at AS created_at,
    collected_at AS updated_at,
    'kept' AS action
FROM articles_raw ANTI JOIN winners USING (id)
UNION ALL
SELECT
    winners.id,
    winners.source,
    winners.title,
    winners.journal,
    if(
        json_type(doc, 'citations_count') IN ('BIGINT', 'UBIGINT'),
        coalesce(TRY_CAST(doc ->> 'citations_count' AS INTEGER), 0),
        0
    ),
    if(known.id IS NULL, TIMESTAMPTZ '2025-07-01 00:00:00Z', known.collected_at),
    TIMESTAMPTZ '2025-07-01 00:00:00Z',
    if(known.id IS NULL, 'inserted', 'updated')
FROM winners LEFT JOIN articles_raw AS known ON winners.id = known.id
