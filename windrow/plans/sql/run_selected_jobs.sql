WITH fatal_lines AS (
    SELECT ts_ms, CASE WHEN json_valid(msg_value) THEN msg_value END AS payload
    FROM lines
    WHERE source_table = 'second_lines'
      AND NOT regexp_matches(
          regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
      AND list_reverse(json_extract_string(payload, '$.*'))[
          list_position(list_reverse(json_keys(payload)), 'log_event')] = 'FATAL'
)
SELECT 'words' AS job, word AS out_key, count(*) AS final_count
FROM line_words
WHERE source_table = 'second_lines'
GROUP BY word
UNION ALL
SELECT 'fatal', format('[value@{}/{}]', window_start, window_start + 180000), count(*)
FROM (
    SELECT (floor(ts_ms / 60000)::BIGINT - unnest([0, 1, 2])) * 60000 AS window_start
    FROM fatal_lines
)
GROUP BY window_start
