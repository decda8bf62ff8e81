SELECT arrival_id,
       CASE
           WHEN NOT is_object THEN 'malformed'
           WHEN has_level IS NOT true THEN 'missing_field'
           WHEN log_event = 'FATAL' THEN 'match'
           ELSE 'no_match'
       END AS verdict
FROM logs
