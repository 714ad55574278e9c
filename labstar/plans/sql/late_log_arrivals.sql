-- How late request-log rows arrive, per UTC day of ts.
WITH r AS (SELECT DISTINCT *, (epoch_us(logged_at) - epoch_us(ts)) / 1000000.0 AS delay FROM request_log)
SELECT CAST(ts AS DATE) AS day, count(*) AS rows, count(*) FILTER (WHERE delay > 600) AS late, max(delay) AS max_delay_s
FROM r GROUP BY 1
