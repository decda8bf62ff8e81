SELECT arrival_id, ts_ms, stream_time_ms, stream_time_ms - ts_ms AS lateness_ms,
       count(*) FILTER (window_end <= stream_time_ms)::INT AS windows_missed
FROM fatal_hops
GROUP BY ALL
