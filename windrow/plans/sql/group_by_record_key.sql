SELECT msg_key, count(*) AS records, lpad(hex(count(*)), 16, '0') AS count_hex
FROM log_records
WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
GROUP BY msg_key
