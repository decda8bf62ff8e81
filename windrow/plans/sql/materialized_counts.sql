SELECT lookup_id, count(records) AS windows_found, coalesce(sum(records), 0)::BIGINT AS count_sum,
       max(records) AS peak_count,
       first(window_start ORDER BY records DESC, window_start) AS peak_start
FROM window_lookups
LEFT JOIN (SELECT msg_key, window_start, count(*) AS records FROM fatal_hops GROUP BY ALL) AS store
    ON store.msg_key = window_lookups.msg_key
    AND (time_from IS NULL OR window_start * 1000 >= epoch_us(time_from))
    AND (time_to IS NULL OR window_start * 1000 <= epoch_us(time_to))
GROUP BY lookup_id
