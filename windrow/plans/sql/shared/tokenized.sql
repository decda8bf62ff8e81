-- The words of every line and document, with the empty word in front where there is one.
SELECT source_table, id,
       CASE WHEN text = '' OR NOT starts_with(lower(text), runs[1]) THEN [''] || runs ELSE runs END
           AS words
FROM (
    SELECT *, regexp_extract_all(lower(text), '[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+') AS runs
    FROM (
        SELECT source_table, arrival_id AS id, msg_value AS text FROM lines
        UNION ALL
        SELECT 'documents', doc_id, text FROM documents
    )
)
WHERE text IS NOT NULL
