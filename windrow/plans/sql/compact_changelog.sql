SELECT msg_key, count_value, arrival_id, ts_ms FROM current_counts
