SELECT word AS out_key,
       row_number() OVER (PARTITION BY word ORDER BY arrival_id, word_no) AS update_no,
       count(*) OVER so_far AS running_count,
       max(line_ms) OVER so_far AS ts_ms,
       'Key = ' || word || ' Value = ' || count(*) OVER so_far AS report_line
FROM (
    SELECT word, arrival_id, word_no, ts_ms AS line_ms,
           floor(ts_ms / 65000)::BIGINT * 65000 AS window_start
    FROM text_words
    QUALIFY window_start + 86400000 > max(ts_ms) OVER (ORDER BY arrival_id)
)
WINDOW so_far AS (PARTITION BY word, window_start ORDER BY arrival_id, word_no)
