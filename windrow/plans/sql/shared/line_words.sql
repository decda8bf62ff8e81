-- One row per word of either text topic.
SELECT lines.* EXCLUDE (msg_value), unnest(range(len(words)))::INT AS word_no, unnest(words) AS word
FROM lines
JOIN tokenized ON tokenized.source_table = lines.source_table AND id = arrival_id
WHERE tokenized.source_table <> 'documents'
