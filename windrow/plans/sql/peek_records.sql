SELECT topic, partition_id, count(*) AS records, count(*) - count(msg_key) AS null_keys,
       count(*) - count(msg_value) AS null_values,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
       floor(epoch_us(min(ts)) / 1000)::BIGINT AS first_ms,
       floor(epoch_us(max(ts)) / 1000)::BIGINT AS last_ms, max(msg_offset) AS last_offset
FROM log_records
GROUP BY topic, partition_id
