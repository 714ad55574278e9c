-- Hourly server-error share per path.
SELECT date_trunc('hour', ts) AS hour, path, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors,
       count(*) FILTER (WHERE status >= 500) / count(*) AS error_rate
FROM (SELECT DISTINCT * FROM request_log) GROUP BY ALL
