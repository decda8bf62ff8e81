SELECT msg_key, window_start, count(*) AS records
FROM (
    SELECT msg_key, floor(ts_ms / 120000)::BIGINT * 120000 AS window_start
    FROM lines
    WHERE source_table = 'text_lines' AND msg_key IS NOT NULL
    QUALIFY window_start + 86400000 > max(ts_ms) OVER ()
)
GROUP BY ALL
