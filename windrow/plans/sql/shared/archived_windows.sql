-- The archived records that have a window key, with its parts.
SELECT *,
       strftime(epoch_ms(window_start), '%Y-%m-%dT%H:%M:%SZ') AS window_start_ins,
       strftime(epoch_ms(window_end), '%Y-%m-%dT%H:%M:%SZ') AS window_end_ins
FROM (
    SELECT arrival_id, msg_value,
           regexp_replace(msg_key, '(_ins":\s*)([0-9][-0-9T:.]*Z)', '\1"\2"', 'g') AS quoted,
           CASE WHEN json_valid(quoted) THEN quoted END AS parts,
           json_extract_string(parts, '$.key') AS out_key,
           try_cast(json_extract_string(parts, '$.window_start') AS BIGINT) AS window_start,
           try_cast(json_extract_string(parts, '$.window_end') AS BIGINT) AS window_end
    FROM window_archive
)
WHERE json_type(parts, '$.key') = 'VARCHAR'
  AND json_type(parts, '$.window_start') LIKE '%BIGINT' AND window_start IS NOT NULL
  AND json_type(parts, '$.window_end') LIKE '%BIGINT' AND window_end IS NOT NULL
