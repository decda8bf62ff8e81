WITH breaches AS (
    SELECT msg_key, window_start, count(*) AS records,
           window_start - lag(window_start) OVER (PARTITION BY msg_key ORDER BY window_start) AS step
    FROM fatal_hops
    WHERE msg_key IS NOT NULL
    GROUP BY msg_key, window_start
    HAVING records >= 3
)
SELECT msg_key, min(window_start) AS episode_start, max(window_start) + 180000 AS episode_end,
       count(*) AS window_count, max(records) AS peak_count,
       first(window_start ORDER BY records DESC, window_start) AS peak_start
FROM (
    SELECT *,
           count(*) FILTER (step > 60000) OVER (PARTITION BY msg_key ORDER BY window_start) AS episode
    FROM breaches
)
GROUP BY msg_key, episode
