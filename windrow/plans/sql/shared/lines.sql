-- The records of both text topics.
SELECT *, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms
FROM (
    SELECT 'text_lines' AS source_table, * FROM text_lines
    UNION ALL
    SELECT 'second_lines', * FROM second_lines
)
