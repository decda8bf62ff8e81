SELECT word, count(*) FILTER (copy_no = 1) AS occurrences, count(*) AS raw_occurrences
FROM line_words
JOIN (
    SELECT source_table, arrival_id,
           row_number() OVER (PARTITION BY msg_key, msg_value, ts) AS copy_no
    FROM lines
) USING (source_table, arrival_id)
WHERE word <> ''
GROUP BY word
