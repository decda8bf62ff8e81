SELECT word, window_start, window_start + 65000 AS window_end, count(*) AS occurrences,
       lpad(hex(count(*)), 16, '0') AS count_hex
FROM (
    SELECT word, floor(ts_ms / 65000)::BIGINT * 65000 AS window_start FROM text_words
    QUALIFY window_start + 86400000 > max(ts_ms) OVER (ORDER BY arrival_id)
)
GROUP BY word, window_start
