SELECT word, count(*) AS occurrences, count(DISTINCT id) AS doc_count
FROM (SELECT id, unnest(words) AS word FROM tokenized WHERE source_table = 'documents')
GROUP BY word
