SELECT arrival_id, out_key, format('[{}@{}/{}]', out_key, window_start, window_end) AS window_label,
       msg_value
FROM archived_windows
