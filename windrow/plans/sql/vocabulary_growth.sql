SELECT hour_start, sum(occurrences)::BIGINT AS occurrences, count(*) AS distinct_words,
       count(*) FILTER (is_new) AS new_words,
       (sum(new_words) OVER (ORDER BY hour_start))::BIGINT AS vocabulary
FROM (SELECT *, hour_start = min(hour_start) OVER (PARTITION BY word) AS is_new FROM hourly_words)
GROUP BY hour_start
