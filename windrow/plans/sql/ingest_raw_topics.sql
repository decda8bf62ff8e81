SELECT DISTINCT topic, partition_id, msg_offset,
       CASE
           WHEN ts IS NULL OR epoch_us(ts) < 0 THEN 'bad_time'
           WHEN msg_key IS NOT NULL AND try(decode(msg_key)) IS NULL THEN 'bad_key'
           WHEN msg_value IS NOT NULL AND try(decode(msg_value)) IS NULL THEN 'bad_value'
           ELSE 'stored'
       END AS outcome,
       if(outcome = 'stored', epoch_us(ts) // 1000, NULL) AS ts_ms,
       strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS ts_date,
       if(outcome = 'stored', try(decode(msg_key)), NULL) AS key_text,
       if(outcome = 'stored', try(decode(msg_value)), NULL) AS value_text
FROM raw_records
