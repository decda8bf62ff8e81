SELECT msg_key, strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS ts_date, count(*) AS updates,
       count(*) FILTER (count_value < previous) AS restarts,
       try_cast(sum(if(count_value < previous, count_value, count_value - previous)) AS BIGINT)
           AS increase
FROM (
    SELECT *, lag(count_value, 1, count_value) OVER (PARTITION BY msg_key ORDER BY ts, arrival_id)
                  AS previous
    FROM count_updates
    WHERE msg_key IS NOT NULL AND count_value >= 0
)
GROUP BY ALL
