SELECT arrival_id, msg_key, msg_value, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms
FROM log_records
QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY msg_key, msg_value, ts)
