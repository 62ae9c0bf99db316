-- Each article message with its parsed object, its string fields and the outcome of checking it.
WITH objects AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(msg_value AS JSON)) = 'OBJECT' THEN msg_value END AS doc
    FROM topic_messages
    WHERE topic = 'articles.raw'
), fields AS (
    SELECT
        *,
        if(json_type(doc, 'id') = 'VARCHAR', doc ->> 'id', NULL) AS id,
        if(json_type(doc, 'source') = 'VARCHAR', doc ->> 'source', NULL) AS source,
        if(json_type(doc, 'title') = 'VARCHAR', doc ->> 'title', NULL) AS title,
        if(json_type(doc, 'abstract') = 'VARCHAR', doc ->> 'abstract', NULL) AS abstract,
        if(json_type(doc, 'journal') = 'VARCHAR', doc ->> 'journal', NULL) AS journal,
        if(json_type(doc, 'collected_at') = 'VARCHAR', doc ->> 'collected_at', NULL) AS collected_at
    FROM objects
), checked AS (
    SELECT
        *,
        CASE
            WHEN coalesce(id, '') = '' THEN 'Champ manquant : ''id'''
            WHEN coalesce(source, '') = '' THEN 'Champ manquant : ''source'''
            WHEN coalesce(title, '') = '' THEN 'Champ manquant : ''title'''
            WHEN coalesce(collected_at, '') = '' THEN 'Champ manquant : ''collected_at'''
            WHEN source NOT IN ('pubmed', 'arxiv', 's2orc', 'manual')
                THEN 'Source invalide : ''' || source || ''''
            WHEN regexp_full_match(title, '[\t-\r\x1c-\x1f\x85\p{Z}]*') THEN 'Titre vide'
            ELSE ''
        END AS reason
    FROM fields
)
SELECT
    *,
    CASE
        WHEN reason <> '' THEN 'skipped'
        WHEN strlen(msg_value) > 10485760 THEN 'failed'
        ELSE 'sent'
    END AS outcome
FROM checked
