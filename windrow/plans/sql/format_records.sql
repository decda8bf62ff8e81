SELECT arrival_id,
       'Key = ' || coalesce(msg_key, 'null') || ' Value = ' || coalesce(count_value::VARCHAR, 'null')
           AS report_line
FROM count_updates
