SELECT out_key, window_start, window_end, last(published ORDER BY arrival_id) AS count_value,
       count(*) AS versions
FROM (
    SELECT *, CASE WHEN json_valid(msg_value) THEN json_extract(msg_value, '$.count') END AS member,
           if(json_type(member) LIKE '%BIGINT', try_cast(member AS BIGINT), NULL) AS published
    FROM archived_windows
)
WHERE msg_value IS NULL OR published IS NOT NULL
GROUP BY ALL
HAVING count_value IS NOT NULL
