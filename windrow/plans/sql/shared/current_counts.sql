-- Each key's last update, unless that deleted it.
SELECT msg_key, count_value, arrival_id, ts_ms
FROM count_updates
WHERE msg_key IS NOT NULL
QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY msg_key) AND count_value IS NOT NULL
