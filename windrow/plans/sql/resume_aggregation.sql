WITH first_half AS (
    SELECT arrival_id FROM log_records
    QUALIFY row_number() OVER (ORDER BY arrival_id) <= count(*) OVER () // 2
)
SELECT window_start, count(*) AS fatal_count,
       CASE
           WHEN window_end <= (SELECT max(ts_ms) FROM fatals JOIN first_half USING (arrival_id))
               THEN 'run_1'
           WHEN window_end <= (SELECT max(ts_ms) FROM fatals) THEN 'run_2'
           ELSE 'open'
       END AS status
FROM fatal_hops
WHERE window_end > stream_time_ms
GROUP BY window_start, window_end
