WITH errors AS (
    SELECT floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms FROM events
    WHERE event_type = 'error' AND ts IS NOT NULL
)
SELECT window_start, window_start + 180000 AS window_end, count(*) AS error_count,
       json_object('count', count(*))::VARCHAR AS out_value
FROM (SELECT (floor(ts_ms / 60000)::BIGINT - unnest([0, 1, 2])) * 60000 AS window_start FROM errors)
WHERE window_end <= (SELECT max(ts_ms) FROM errors)
GROUP BY window_start
