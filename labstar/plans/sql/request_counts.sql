-- Requests by method, path and status over distinct log rows.
SELECT method, path, status, count(*) AS requests FROM (SELECT DISTINCT * FROM request_log) GROUP BY ALL
