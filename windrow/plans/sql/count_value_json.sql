SELECT word, count(*) AS occurrences, json_object('count', count(*))::VARCHAR AS out_value
FROM line_words
WHERE source_table = 'second_lines'
GROUP BY word
