SELECT arrival_id, msg_key, ts_ms, log_event, service, message, event_id, trace_id, duration_ms,
       ctx_zone
FROM logs
WHERE is_object
