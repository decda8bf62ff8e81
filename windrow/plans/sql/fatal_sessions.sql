WITH steps AS (
    SELECT msg_key, ts_ms, ts_ms - lag(ts_ms) OVER (PARTITION BY msg_key ORDER BY ts_ms) AS step
    FROM fatals
    WHERE msg_key IS NOT NULL
)
SELECT msg_key, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, count(*) AS fatal_count
FROM (
    SELECT *, count(*) FILTER (step > 300000) OVER (PARTITION BY msg_key ORDER BY ts_ms) AS burst
    FROM steps
)
GROUP BY msg_key, burst
