SELECT msg_key, window_start, window_start + 180000 AS window_end,
       strftime(epoch_ms(window_start), '%Y-%m-%dT%H:%M:%SZ') AS window_start_ins,
       strftime(epoch_ms(window_end), '%Y-%m-%dT%H:%M:%SZ') AS window_end_ins,
       count(*) AS records
FROM (
    SELECT msg_key,
           (floor(epoch_us(ts) / 60000000)::BIGINT - unnest([0, 1, 2])) * 60000 AS window_start
    FROM log_records
)
WHERE msg_key IS NOT NULL
GROUP BY msg_key, window_start
