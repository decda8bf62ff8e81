SELECT arrival_id, msg_key, count_value, '{"count":' || count_value || '}' AS out_value
FROM count_updates
