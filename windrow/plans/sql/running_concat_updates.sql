SELECT arrival_id, row_number() OVER so_far AS update_no,
       (sum(length(msg_value)) OVER so_far - length(msg_value))::BIGINT AS start_pos,
       (sum(length(msg_value)) OVER so_far)::BIGINT AS total_length,
       (sum(strlen(msg_value)) OVER so_far)::BIGINT AS total_bytes
FROM log_records
WHERE msg_value IS NOT NULL
WINDOW so_far AS (ORDER BY arrival_id)
