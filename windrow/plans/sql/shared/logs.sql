-- Every log record with its time in milliseconds and its well-typed fields.
SELECT *, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms,
       arrival_id IN (SELECT arrival_id FROM log_objects) AS is_object
FROM log_records
LEFT JOIN (
    SELECT arrival_id,
           bool_or(field_name = 'log_event' AND kind <> 'NULL') AS has_level,
           max(content) FILTER (field_name = 'log_event' AND kind = 'VARCHAR') AS log_event,
           max(content) FILTER (field_name = 'service' AND kind = 'VARCHAR') AS service,
           max(content) FILTER (field_name = 'message' AND kind = 'VARCHAR') AS message,
           max(content) FILTER (field_name = 'logged_at' AND kind = 'VARCHAR') AS logged_at,
           max(content) FILTER (field_name = 'event_id' AND kind = 'VARCHAR') AS event_id,
           max(content) FILTER (field_name = 'trace_id' AND kind = 'VARCHAR') AS trace_id,
           max(content) FILTER (field_name = 'caused_by' AND kind = 'VARCHAR') AS caused_by,
           max(try_cast(content AS BIGINT))
               FILTER (field_name = 'duration_ms' AND kind LIKE '%BIGINT') AS duration_ms,
           max(CASE WHEN field_name = 'ctx' AND kind = 'OBJECT' THEN
               list_transform(
                   list_filter(
                       list_zip(json_keys(content), json_extract(content, '$.*')),
                       lambda member: member[1] = 'zone'),
                   lambda member: if(json_type(member[2]) = 'VARCHAR', (member[2] ->> '$'), NULL)
               )[-1] END) AS ctx_zone
    FROM log_fields
    GROUP BY arrival_id
) USING (arrival_id)
