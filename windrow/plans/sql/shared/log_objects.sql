-- The log records whose payload is one strict JSON object. DuckDB's parser also accepts trailing
-- commas, NaN and Infinity, so those are looked for outside the strings.
SELECT arrival_id, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms,
       CASE WHEN json_valid(msg_value) THEN msg_value END AS payload
FROM log_records
WHERE json_type(payload) = 'OBJECT'
  AND NOT regexp_matches(
      regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
