SELECT arrival_id, msg_key, msg_value, ts_ms FROM fatals
