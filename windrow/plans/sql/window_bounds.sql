SELECT arrival_id, out_key, window_start, window_end, window_start_ins, window_end_ins
FROM archived_windows
