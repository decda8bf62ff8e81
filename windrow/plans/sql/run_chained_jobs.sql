WITH first_copies AS (
    SELECT arrival_id, ts_ms AS record_ms FROM logs
    WHERE log_event = 'FATAL'
    QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY msg_key, msg_value, ts)
), hops AS (
    SELECT *, (floor(record_ms / 60000)::BIGINT - unnest([0, 1, 2])) * 60000 AS window_start
    FROM (SELECT *, max(record_ms) OVER (ORDER BY arrival_id) AS stream_time_ms FROM first_copies)
)
SELECT window_start, count(*) AS fatal_count, max(record_ms) AS ts_ms,
       'Key = ' || json_object(
           'window_start', window_start,
           'window_end', window_start + 180000,
           'window_start_ins', strftime(epoch_ms(window_start), '%Y-%m-%dT%H:%M:%SZ'),
           'window_end_ins', strftime(epoch_ms(window_start + 180000), '%Y-%m-%dT%H:%M:%SZ'),
           'key', 'value'
       ) || 'Value = ' || json_object('count', count(*)) AS report_line
FROM hops
WHERE window_start + 180000 BETWEEN stream_time_ms + 1 AND (SELECT max(record_ms) FROM first_copies)
GROUP BY window_start
