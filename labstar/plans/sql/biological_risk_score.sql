-- Per-patient risk score: own below-optimal share per catalogue biomarker, weighted by the
-- biomarker's population below-optimal share.
WITH r AS (SELECT DISTINCT ON (id) * FROM biomarker_results),
a AS (SELECT DISTINCT id, patient_id FROM analysis_reports WHERE patient_id IS NOT NULL),
pp AS (
  SELECT a.patient_id, r.biomarker_name, count(*) AS n,
         count(*) FILTER (WHERE r.optimality_status = 'BELOW_OPTIMAL') AS below,
         count(*) FILTER (WHERE coalesce(r.is_red_flag, false)) AS red
  FROM r JOIN a ON a.id = r.report_id
  WHERE r.biomarker_name IN (SELECT name FROM biomarker_thresholds)
  GROUP BY ALL
), pop AS (
  SELECT biomarker_name, CAST(sum(below) AS DOUBLE) / sum(n) AS f FROM pp GROUP BY ALL
)
SELECT pp.patient_id, count(*) AS biomarkers_tested, CAST(sum(n) AS BIGINT) AS measurements,
       CAST(sum(below) AS BIGINT) AS below_optimal, CAST(sum(red) AS BIGINT) AS red_flags,
       coalesce(100 * sum(CAST(below AS DOUBLE) / n * f) / nullif(sum(f), 0), 0) AS risk_score
FROM pp JOIN pop USING (biomarker_name)
GROUP BY pp.patient_id
