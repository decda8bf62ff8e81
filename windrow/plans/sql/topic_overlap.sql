SELECT floor(epoch_us(ts) / 3600000000)::BIGINT * 3600000 AS hour_start,
       sum(least(in_first, in_second))::BIGINT AS matched_pairs,
       sum(greatest(in_first - in_second, 0))::BIGINT AS only_first,
       sum(greatest(in_second - in_first, 0))::BIGINT AS only_second
FROM (
    SELECT ts, count(*) FILTER (source_table = 'text_lines') AS in_first,
           count(*) FILTER (source_table = 'second_lines') AS in_second
    FROM lines
    GROUP BY msg_key, msg_value, ts
)
GROUP BY ALL
