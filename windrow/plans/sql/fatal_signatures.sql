SELECT service, regexp_replace(message, '[0-9]+', '#', 'g') AS signature, count(*) AS records,
       count(DISTINCT msg_key) AS key_count, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       arg_min(message, arrival_id) AS example,
       (SELECT max(ts_ms) FROM logs) - min(ts_ms) < 86400000 AS is_new
FROM fatals
WHERE service IS NOT NULL AND message IS NOT NULL
GROUP BY 1, 2
