-- One row per word of the first text topic.
SELECT * FROM line_words WHERE source_table = 'text_lines'
