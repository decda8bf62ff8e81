SELECT arrival_id, word_no, word,
       row_number() OVER (PARTITION BY word ORDER BY arrival_id, word_no) AS running_count
FROM text_words
