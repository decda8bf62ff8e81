-- Each FATAL record once for each of its three windows.
SELECT *, window_start + 180000 AS window_end
FROM (
    SELECT *, (floor(ts_ms / 60000)::BIGINT - unnest([0, 1, 2])) * 60000 AS window_start
    FROM fatals
)
