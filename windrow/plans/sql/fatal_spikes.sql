WITH counts AS (
    SELECT service, floor(ts_ms / 180000)::BIGINT * 180000 AS window_start, count(*) AS fatal_count
    FROM fatals
    WHERE service IS NOT NULL
    GROUP BY ALL
), baselines AS (
    SELECT this.*, coalesce(sum(earlier.fatal_count), 0) AS total,
           20 * coalesce(sum(earlier.fatal_count * earlier.fatal_count), 0) - total * total AS spread
    FROM counts AS this
    LEFT JOIN counts AS earlier
        ON earlier.service = this.service
        AND this.window_start - earlier.window_start BETWEEN 1 AND 20 * 180000
    GROUP BY this.service, this.window_start, this.fatal_count
)
SELECT service, window_start, fatal_count, total / 20 AS baseline_mean,
       sqrt(spread) / 20 AS baseline_sd
FROM baselines
WHERE fatal_count >= 3 AND 20 * fatal_count > total
  AND (20 * fatal_count - total) * (20 * fatal_count - total) > 9 * spread
