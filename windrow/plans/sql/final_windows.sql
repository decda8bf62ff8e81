SELECT topic, partition_id, msg_key, window_start, count(*) AS fatal_count
FROM (
    SELECT * FROM fatal_hops
    WHERE msg_key IS NOT NULL
    QUALIFY window_end > max(ts_ms) OVER (PARTITION BY topic, partition_id ORDER BY arrival_id)
        AND window_end <= max(ts_ms) OVER (PARTITION BY topic, partition_id)
)
GROUP BY ALL
