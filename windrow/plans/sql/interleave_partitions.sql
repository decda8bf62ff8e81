SELECT topic, partition_id, msg_offset,
       row_number() OVER (ORDER BY clock, topic, partition_id, msg_offset) - 1 AS merged_no,
       ts_ms, hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM (
    SELECT *, max(ts_ms) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS clock
    FROM (SELECT DISTINCT *, epoch_us(ts) // 1000 AS ts_ms FROM raw_records WHERE epoch_us(ts) >= 0)
)
