SELECT arrival_id,
       json_object(
           'window_start', window_start,
           'window_end', window_end,
           'window_start_ins', window_start_ins,
           'window_end_ins', window_end_ins,
           'key', out_key
       )::VARCHAR AS msg_key,
       msg_value
FROM archived_windows
