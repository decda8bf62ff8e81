SELECT json_object(
           'window_start', window_start,
           'window_end', window_end,
           'window_start_ins', strftime(epoch_ms(window_start), '%Y-%m-%dT%H:%M:%SZ'),
           'window_end_ins', strftime(epoch_ms(window_end), '%Y-%m-%dT%H:%M:%SZ'),
           'key', fatal_hops.msg_key
       )::VARCHAR AS msg_key,
       json_object('count', count(*))::VARCHAR AS msg_value
FROM fatal_hops
WHERE fatal_hops.msg_key IS NOT NULL
GROUP BY fatal_hops.msg_key, window_start, window_end
