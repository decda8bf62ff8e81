-- Each window of a FATAL record, with the first record at or after its end.
SELECT window_start, closer.arrival_id AS closing_arrival_id, closer.ts_ms AS closing_ms
FROM (SELECT DISTINCT window_start, window_end FROM fatal_hops)
ASOF LEFT JOIN (
    SELECT stream_time_ms AS ts_ms, min(arrival_id) AS arrival_id FROM fatals GROUP BY 1
) AS closer ON window_end <= closer.ts_ms
