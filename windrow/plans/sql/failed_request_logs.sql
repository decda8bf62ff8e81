SELECT arrival_id, msg_key, msg_value, ts_ms, trace_id,
       min(arrival_id) FILTER (log_event = 'FATAL') OVER (PARTITION BY trace_id) AS first_fatal_id
FROM logs
WHERE trace_id IS NOT NULL
QUALIFY first_fatal_id IS NOT NULL
