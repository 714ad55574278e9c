-- Reports whose header disagrees with their stored results.
WITH r AS (SELECT DISTINCT ON (id) * FROM biomarker_results),
t AS (
  SELECT report_id, count(*) AS n, count(*) FILTER (WHERE optimality_status = 'OPTIMAL') AS opt,
         count(*) FILTER (WHERE is_red_flag) AS red
  FROM r GROUP BY 1
), j AS (
  SELECT a.id AS report_id, a.total_biomarkers, coalesce(t.n, 0) AS results, a.red_flag_count,
         coalesce(t.red, 0) AS flagged, a.optimality_score,
         CASE WHEN coalesce(t.n, 0) > 0 THEN
           CAST(((10000 * opt) // n + CASE WHEN 2 * ((10000 * opt) % n) > n THEN 1
                                           WHEN 2 * ((10000 * opt) % n) = n AND ((10000 * opt) // n) % 2 = 1 THEN 1
                                           ELSE 0 END) / 100.0 AS DECIMAL(5,2)) END AS expected_score
  FROM analysis_reports a LEFT JOIN t ON t.report_id = a.id
)
SELECT * FROM j
WHERE total_biomarkers IS NULL OR total_biomarkers <> results
   OR red_flag_count IS NULL OR red_flag_count <> flagged
   OR optimality_score IS NULL OR optimality_score IS DISTINCT FROM expected_score
