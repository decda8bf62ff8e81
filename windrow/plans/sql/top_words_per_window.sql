SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, word))::INT AS place,
       word, occurrences
FROM (
    SELECT floor(ts_ms / 65000)::BIGINT * 65000 AS window_start, word, count(*) AS occurrences
    FROM text_words
    WHERE word <> ''
    GROUP BY ALL
)
QUALIFY place <= 5
