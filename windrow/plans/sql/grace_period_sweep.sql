SELECT grace_s,
       count(*) FILTER (window_end + grace_s * 1000 > stream_time_ms) AS counted,
       count(*) FILTER (window_end + grace_s * 1000 <= stream_time_ms) AS missed,
       count(DISTINCT arrival_id)
           - count(DISTINCT arrival_id) FILTER (window_end + grace_s * 1000 > stream_time_ms)
           AS records_lost,
       count(DISTINCT window_start) FILTER (window_end + grace_s * 1000 <= stream_time_ms)
           AS windows_short
FROM (SELECT unnest([0, 10, 60, 300, 3600, 86220]) AS grace_s)
LEFT JOIN fatal_hops ON true
GROUP BY grace_s
