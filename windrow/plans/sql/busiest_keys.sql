SELECT (row_number() OVER (ORDER BY sum(in_minute) DESC, msg_key))::INT AS place, msg_key,
       sum(in_minute)::BIGINT AS records,
       sum(in_minute) / (SELECT count(*) FROM log_records) AS record_share,
       sum(bytes)::BIGINT AS value_bytes, max(in_minute) AS peak_per_minute
FROM (
    SELECT msg_key, count(*) AS in_minute, coalesce(sum(strlen(msg_value)), 0) AS bytes
    FROM log_records
    WHERE msg_key IS NOT NULL
    GROUP BY msg_key, floor(epoch_us(ts) / 60000000)
)
GROUP BY msg_key
QUALIFY place <= 20
