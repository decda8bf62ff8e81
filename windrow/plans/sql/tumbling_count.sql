SELECT msg_key, window_start, window_start + 65000 AS window_end, count(*) AS records
FROM (SELECT msg_key, floor(epoch_us(ts) / 65000000)::BIGINT * 65000 AS window_start FROM text_lines)
WHERE msg_key IS NOT NULL
GROUP BY msg_key, window_start
