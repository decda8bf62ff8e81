WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY arrival_id)
                  - row_number() OVER (PARTITION BY msg_key, log_event ORDER BY arrival_id) AS run
    FROM logs
    WHERE msg_key IS NOT NULL AND log_event IN ('FATAL', 'INFO')
)
SELECT msg_key, min(arrival_id) AS from_arrival_id, if(log_event = 'FATAL', 'down', 'up') AS status,
       arg_min(ts_ms, arrival_id) AS from_ms, count(*) AS records,
       lead(from_arrival_id) OVER (PARTITION BY msg_key ORDER BY from_arrival_id) AS to_arrival_id
FROM runs
GROUP BY msg_key, log_event, run
