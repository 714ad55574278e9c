-- Per day of receipt: counts of late and future-dated submissions and the largest lag.
WITH rows AS (SELECT DISTINCT * FROM submissions)
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS submissions,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - report_date > 30) AS late,
       count(*) FILTER (WHERE report_date > CAST(received_at AS DATE)) AS future,
       CAST(max(CAST(received_at AS DATE) - report_date) AS INTEGER) AS max_lag_days
FROM rows GROUP BY 1
