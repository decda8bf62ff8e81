WITH positions AS (
    SELECT app_name, topic, partition_id,
           first(next_offset ORDER BY committed_at DESC, next_offset DESC NULLS LAST)
               AS resume_offset
    FROM offset_commits
    GROUP BY ALL
), offered AS (
    SELECT *, resume_offset IS NULL OR msg_offset >= resume_offset AS unread
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT app_name) FROM offset_commits)) AS app_name FROM logs
    )
    LEFT JOIN positions USING (app_name, topic, partition_id)
)
SELECT app_name, topic, partition_id, resume_offset, count(*) FILTER (unread) AS pending,
       count(*) FILTER (unread AND log_event = 'FATAL') AS pending_fatal,
       min(ts_ms) FILTER (unread) AS oldest_ms
FROM offered
GROUP BY ALL
