SELECT topic, partition_id, sum(deliveries)::BIGINT AS dump_rows, count(*) AS records,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (skipped > 0) AS gaps, sum(skipped)::BIGINT AS missing_offsets,
       max(skipped) AS widest_gap, count(*) FILTER (ts_us IS NULL OR ts_us < 0) AS untimed,
       count(*) FILTER (ts_us >= 0 AND ts_us < latest_us) AS out_of_order
FROM (
    SELECT *, coalesce(msg_offset - lag(msg_offset) OVER in_order - 1, 0) AS skipped,
           max(ts_us) OVER in_order AS latest_us
    FROM (
        SELECT topic, partition_id, msg_offset, epoch_us(ts) AS ts_us, count(*) AS deliveries
        FROM raw_records
        GROUP BY ALL
    )
    WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
)
GROUP BY topic, partition_id
