SELECT msg_key, folded, outcome[1] AS smoothed_ms, outcome[2] AS peak_ms
FROM (
    SELECT msg_key, count(*) AS folded,
           list_reduce(
               [[0, 0]] || list([duration_ms] ORDER BY arrival_id),
               lambda state, item: [
                   (7 * state[1] + item[1]) // 8, greatest(state[2], (7 * state[1] + item[1]) // 8)
               ]
           ) AS outcome
    FROM logs
    WHERE msg_key IS NOT NULL AND duration_ms BETWEEN 0 AND 999999999999
    GROUP BY msg_key
)
