SELECT topic, partition_id, msg_offset, ts_ms, msg_key, msg_value FROM lines
