-- One row per top-level field of each object. Of duplicate names the last wins.
SELECT * FROM (
    SELECT arrival_id, ts_ms,
           unnest(range(len(json_keys(payload)))) AS place,
           unnest(json_keys(payload)) AS field_name,
           unnest(json_type(payload, '$.*')) AS kind,
           unnest(json_extract_string(payload, '$.*')) AS content
    FROM log_objects
)
QUALIFY place = max(place) OVER (PARTITION BY arrival_id, field_name)
