SELECT id AS doc_id, len(words)::INT AS word_count,
       coalesce(array_to_string(words, ' '), '') AS words
FROM tokenized
WHERE source_table = 'documents'
