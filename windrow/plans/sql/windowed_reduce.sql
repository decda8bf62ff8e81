SELECT msg_key, floor(epoch_us(ts) / 120000000)::BIGINT * 120000 AS window_start,
       count(*) AS records, string_agg(msg_value, '' ORDER BY arrival_id) AS joined_text
FROM text_lines
WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
GROUP BY ALL
