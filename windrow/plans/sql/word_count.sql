SELECT word, count(*) AS occurrences, lpad(hex(count(*)), 16, '0') AS count_hex
FROM text_words
GROUP BY word
