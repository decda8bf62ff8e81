SELECT msg_key, piece_no, length(piece) AS piece_length, piece
FROM (
    SELECT msg_key, piece_no, substring(whole, piece_no * 16384 + 1, 16384) AS piece
    FROM (
        SELECT *, unnest(range(greatest(1, (length(whole) + 16383) // 16384))) AS piece_no
        FROM (
            SELECT msg_key, string_agg(msg_value, '' ORDER BY arrival_id) AS whole
            FROM text_lines
            WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
            GROUP BY msg_key
        )
    )
)
