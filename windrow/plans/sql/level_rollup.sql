SELECT grain, period_start, coalesce(level, 'ALL') AS level_group, count(*) AS records
FROM (
    SELECT grain, floor(ts_ms / length_ms)::BIGINT * length_ms AS period_start,
           if(log_event IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL'), log_event, 'OTHER') AS level
    FROM (
        SELECT ts_ms, log_event, unnest(['minute', 'hour', 'day']) AS grain,
               unnest([60000, 3600000, 86400000]) AS length_ms
        FROM logs
    )
)
GROUP BY grain, period_start, ROLLUP (level)
