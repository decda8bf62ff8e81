SELECT DISTINCT window_start, closing_arrival_id, closing_ms - window_end AS delay_ms
FROM fatal_hops
JOIN fatal_closings USING (window_start)
WHERE closing_arrival_id IS NULL OR arrival_id < closing_arrival_id
