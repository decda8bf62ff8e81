SELECT msg_key, ts_ms AS last_seen_ms,
       lead(ts_ms) OVER (PARTITION BY msg_key ORDER BY ts_ms) AS back_ms,
       coalesce(back_ms, max(ts_ms) OVER ()) - ts_ms AS silent_ms
FROM (
    SELECT DISTINCT msg_key, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms
    FROM log_records
    WHERE msg_key IS NOT NULL
)
QUALIFY silent_ms > 3600000
