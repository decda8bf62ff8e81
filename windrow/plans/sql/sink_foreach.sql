SELECT topic, arrival_id,
       coalesce(msg_key, 'null') || ': ' || coalesce(msg_value, 'null') AS report_line
FROM second_lines
