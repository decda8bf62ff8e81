-- The FATAL records, each with the greatest FATAL time up to its arrival.
SELECT *, max(ts_ms) OVER (ORDER BY arrival_id) AS stream_time_ms
FROM logs
WHERE log_event = 'FATAL'
