SELECT 'value' AS msg_key, count(msg_value) AS records FROM log_records HAVING records > 0
