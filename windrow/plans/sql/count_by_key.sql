SELECT service, log_event, count(*) AS records
FROM logs
WHERE service IS NOT NULL AND log_event IS NOT NULL
GROUP BY ALL
