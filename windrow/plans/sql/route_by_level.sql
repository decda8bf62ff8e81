SELECT CASE
           WHEN log_event IS NULL THEN 'unusable'
           WHEN log_event IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL') THEN lower(log_event)
           ELSE 'other'
       END AS route,
       strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS ts_date, count(*) AS records,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM logs
GROUP BY ALL
