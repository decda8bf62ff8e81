SELECT arrival_id, window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY arrival_id) AS running_count
FROM fatal_hops
WHERE window_start + 86400000 > stream_time_ms
