SELECT rule_id, window_start, window_start + size_ms AS window_end, count(*) AS matches
FROM (
    SELECT rule_id, ts_ms, size_s * 1000::BIGINT AS size_ms, hop_s * 1000::BIGINT AS hop_ms,
           (floor(ts_ms / hop_ms)::BIGINT - unnest(range(size_s // hop_s + 1))) * hop_ms
               AS window_start
    FROM log_fields
    JOIN count_rules USING (field_name)
    WHERE kind = 'VARCHAR' AND content = wanted AND hop_s BETWEEN 1 AND size_s
)
WHERE ts_ms < window_end
GROUP BY ALL
