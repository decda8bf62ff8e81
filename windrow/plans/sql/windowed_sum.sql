SELECT floor(ts_ms / 180000)::BIGINT * 180000 AS window_start, count(*) AS fatal_count,
       count(amount) AS amounts, coalesce(sum(amount), 0)::BIGINT AS total_ms
FROM (
    SELECT ts_ms, if(duration_ms BETWEEN -999999999999 AND 999999999999, duration_ms, NULL) AS amount
    FROM fatals
)
GROUP BY ALL
