SELECT arrival_id, topic, partition_id, msg_offset, ts_ms,
       strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS ts_date, msg_key, msg_value
FROM lines
WHERE source_table = 'text_lines'
