SELECT fatals.arrival_id, fatals.msg_key, count(errors.arrival_id) AS precursors,
       last(errors.arrival_id ORDER BY errors.ts_ms, errors.arrival_id) AS last_error_id,
       last(errors.message ORDER BY errors.ts_ms, errors.arrival_id) AS last_error_message
FROM fatals
LEFT JOIN (SELECT * FROM logs WHERE log_event = 'ERROR') AS errors
    ON errors.msg_key = fatals.msg_key AND fatals.ts_ms - errors.ts_ms BETWEEN 0 AND 180000
GROUP BY fatals.arrival_id, fatals.msg_key
