WITH placed AS (
    SELECT msg_value, (sum(length(msg_value)) OVER (ORDER BY arrival_id))::BIGINT AS end_pos,
           end_pos - length(msg_value) AS start_pos
    FROM log_records
    WHERE msg_value <> ''
), pieces AS (
    SELECT piece_no,
           substring(
               string_agg(msg_value, '' ORDER BY start_pos),
               piece_no * 16384 - min(start_pos) + 1,
               16384
           ) AS piece
    FROM (
        SELECT *, unnest(generate_series(start_pos // 16384, (end_pos - 1) // 16384)) AS piece_no
        FROM placed
    )
    GROUP BY piece_no
)
SELECT 'value' AS out_key, piece_no, length(piece) AS piece_length, md5(piece) AS piece_md5
FROM pieces
