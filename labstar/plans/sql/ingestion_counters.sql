-- Running daily totals of reports and red-flagged results.
WITH r AS (SELECT CAST(created_at AS DATE) AS day FROM analysis_reports),
f AS (SELECT CAST(created_at AS DATE) AS day FROM (SELECT DISTINCT ON (id) * FROM biomarker_results) WHERE is_red_flag),
days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT day FROM r UNION ALL SELECT day FROM f)
)
SELECT d.day,
       (SELECT count(*) FROM r WHERE r.day <= d.day) AS reports_total,
       (SELECT count(*) FROM f WHERE f.day <= d.day) AS red_flag_results_total
FROM days d
