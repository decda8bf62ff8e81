SELECT source_table, arrival_id, msg_key, msg_value, ts_ms,
       coalesce(msg_key, 'null') || ': ' || coalesce(msg_value, 'null') AS report_line
FROM lines
