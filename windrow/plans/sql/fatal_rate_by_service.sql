SELECT service, window_start, count(*) AS records,
       count(*) FILTER (log_event = 'ERROR') AS error_count,
       count(*) FILTER (log_event = 'FATAL') AS fatal_count,
       count(DISTINCT msg_key) FILTER (log_event = 'FATAL') AS failing_keys,
       fatal_count / records AS fatal_rate
FROM (SELECT *, (floor(ts_ms / 60000)::BIGINT - unnest([0, 1, 2])) * 60000 AS window_start FROM logs)
WHERE service IS NOT NULL AND log_event IS NOT NULL
GROUP BY service, window_start
