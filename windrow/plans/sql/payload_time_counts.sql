WITH timed AS (
    SELECT ts_ms,
           CASE WHEN regexp_full_match(
               logged_at,
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}'
               || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))'
           ) THEN epoch_ms(try_cast(logged_at AS TIMESTAMPTZ)) END AS logged_ms
    FROM fatals
), by_payload AS (
    SELECT window_start, count(*) AS records, count(*) - count(logged_ms) AS fallbacks
    FROM (
        SELECT logged_ms,
               (floor(coalesce(logged_ms, ts_ms) / 60000)::BIGINT - unnest([0, 1, 2])) * 60000
                   AS window_start
        FROM timed
    )
    GROUP BY ALL
), by_record AS (
    SELECT window_start, count(*) AS records FROM fatal_hops GROUP BY ALL
)
SELECT window_start, coalesce(by_record.records, 0) AS by_record_time,
       coalesce(by_payload.records, 0) AS by_payload_time, coalesce(fallbacks, 0) AS fallbacks
FROM by_record
FULL JOIN by_payload USING (window_start)
