WITH first_records AS (
    SELECT * FROM logs
    WHERE event_id IS NOT NULL
    QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY event_id)
)
SELECT strftime(epoch_ms(effect.ts_ms), '%Y-%m-%d') AS ts_date,
       cause.service AS from_service, effect.service AS to_service, count(*) AS links,
       count(*) FILTER (effect.log_event = 'FATAL') AS fatal_effects,
       count(*) FILTER (effect.log_event = 'FATAL' AND cause.log_event = 'FATAL') AS fatal_both
FROM first_records AS effect
JOIN first_records AS cause ON effect.caused_by = cause.event_id AND effect.service <> cause.service
GROUP BY ALL
