SELECT window_start,
       nullif(count(*) FILTER (arrival_id < closing_arrival_id), 0) AS published_count,
       count(*) AS corrected_count,
       CASE
           WHEN published_count IS NULL THEN 'inserted'
           WHEN published_count = corrected_count THEN 'unchanged'
           ELSE 'updated'
       END AS change_kind
FROM fatal_hops
JOIN fatal_closings USING (window_start)
WHERE closing_arrival_id IS NOT NULL
GROUP BY window_start
