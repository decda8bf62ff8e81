-- The occurrences of each non-empty word per hour.
SELECT floor(ts_ms / 3600000)::BIGINT * 3600000 AS hour_start, word, count(*) AS occurrences
FROM text_words
WHERE word <> ''
GROUP BY ALL
