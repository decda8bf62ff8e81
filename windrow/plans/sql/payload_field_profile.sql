SELECT field_name,
       CASE
           WHEN kind = 'VARCHAR' THEN 'string'
           WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
           WHEN regexp_full_match(content, '-?[0-9]+') THEN 'integer'
           ELSE 'decimal'
       END AS json_type,
       count(*) AS records, count(*) / (SELECT count(*) FROM log_objects) AS record_share,
       min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM log_fields
GROUP BY 1, 2
