SELECT window_start, format('[value@{}/{}]', window_start, window_end) AS out_key,
       count(*) AS fatal_count, lpad(hex(count(*)), 16, '0') AS count_hex
FROM fatal_hops
WHERE window_start + 86400000 > stream_time_ms
GROUP BY window_start, window_end
