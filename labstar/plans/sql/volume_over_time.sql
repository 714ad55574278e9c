-- Cumulative report and result counts at each day end, as metric samples.
WITH r AS (SELECT CAST(created_at AS DATE) AS day FROM analysis_reports),
m AS (SELECT CAST(created_at AS DATE) AS day FROM (SELECT DISTINCT ON (id) * FROM biomarker_results)),
days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT day FROM r UNION ALL SELECT day FROM m)
)
SELECT 'analyses_total' AS metric, CAST(d.day + 1 AS TIMESTAMP) AS ts, (SELECT count(*) FROM r WHERE r.day <= d.day) AS value FROM days d
UNION ALL
SELECT 'biomarker_results_total', CAST(d.day + 1 AS TIMESTAMP), (SELECT count(*) FROM m WHERE m.day <= d.day) FROM days d
