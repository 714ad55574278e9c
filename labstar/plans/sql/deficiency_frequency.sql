-- Below-optimal frequency per biomarker over results of known patients' reports.
WITH results AS (SELECT DISTINCT ON (id) * FROM biomarker_results),
kept AS (SELECT id FROM analysis_reports WHERE patient_id IN (SELECT id FROM patients)),
facts AS (
  SELECT t.name AS biomarker, t.category, r.optimality_status, r.is_red_flag
  FROM results r
  JOIN kept k ON k.id = r.report_id
  JOIN biomarker_thresholds t ON t.name = r.biomarker_name
)
SELECT biomarker, category,
       count(*) AS measurements,
       count(*) FILTER (WHERE optimality_status = 'BELOW_OPTIMAL') AS below_optimal,
       CAST(((2000 * count(*) FILTER (WHERE optimality_status = 'BELOW_OPTIMAL') + count(*)) // (2 * count(*))) / 10.0 AS DECIMAL(4,1)) AS pct_below_optimal,
       count(*) FILTER (WHERE is_red_flag) AS red_flags
FROM facts
GROUP BY biomarker, category
ORDER BY pct_below_optimal DESC, biomarker
