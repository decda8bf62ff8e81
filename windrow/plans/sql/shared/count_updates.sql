-- The changelog's counts and deletions, decoded.
SELECT *, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms,
       CASE WHEN octet_length(msg_value) = 8 THEN msg_value::BIT::BIGINT END AS count_value
FROM count_changelog
WHERE msg_value IS NULL OR octet_length(msg_value) = 8
