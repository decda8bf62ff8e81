SELECT window_start, window_end, count(*) AS fatal_count,
       json_object(
           'window_start', window_start,
           'window_end', window_end,
           'window_start_ins', strftime(epoch_ms(window_start), '%Y-%m-%dT%H:%M:%SZ'),
           'window_end_ins', strftime(epoch_ms(window_end), '%Y-%m-%dT%H:%M:%SZ'),
           'key', 'value'
       )::VARCHAR AS out_key,
       json_object('count', count(*))::VARCHAR AS out_value
FROM fatal_hops
WHERE window_end > stream_time_ms AND window_end <= (SELECT max(ts_ms) FROM fatals)
GROUP BY window_start, window_end
