WITH RECURSIVE numbered AS (
    SELECT msg_key, arrival_id, ts_ms,
           row_number() OVER (PARTITION BY msg_key ORDER BY arrival_id) AS place
    FROM fatals
    WHERE msg_key IS NOT NULL
), alerts AS (
    SELECT *, 0::BIGINT AS muted_before FROM numbered WHERE place = 1
    UNION ALL
    SELECT later.*, later.place - alerts.place - 1
    FROM alerts
    JOIN numbered AS later
        ON later.msg_key = alerts.msg_key
        AND later.place > alerts.place
        AND later.ts_ms >= alerts.ts_ms + 600000
    QUALIFY later.place = min(later.place) OVER (PARTITION BY later.msg_key)
)
SELECT arrival_id, msg_key, ts_ms, muted_before FROM alerts
