SELECT word, count(DISTINCT arrival_id) FILTER (log_event = 'FATAL') AS fatal_records,
       count(DISTINCT arrival_id) FILTER (log_event <> 'FATAL') AS other_records,
       fatal_records / (fatal_records + other_records) AS fatal_share
FROM (
    SELECT arrival_id, log_event,
           unnest(regexp_extract_all(lower(message), '[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+'))
               AS word
    FROM logs
)
WHERE NOT regexp_full_match(word, '[0-9]+')
GROUP BY word
HAVING fatal_records > 0
