-- Findings of each patient's latest report, in the order to act on.
WITH latest AS (
  SELECT DISTINCT ON (patient_id) patient_id, id FROM analysis_reports
  WHERE report_date IS NOT NULL AND patient_id IN (SELECT id FROM patients)
  ORDER BY patient_id, report_date DESC, created_at DESC, id DESC
),
found AS (
  SELECT DISTINCT ON (r.id) l.patient_id, r.*, coalesce(is_red_flag, false) AS refer,
         (SELECT min(priority) FROM biomarker_thresholds t WHERE t.name = r.biomarker_name) AS priority
  FROM biomarker_results r JOIN latest l ON l.id = r.report_id
  WHERE is_red_flag OR optimality_status IN ('BELOW_OPTIMAL', 'ABOVE_OPTIMAL')
),
advice AS (
  SELECT t.name, s.status, list(c.description ORDER BY c.description) AS actions
  FROM recommendations c JOIN biomarker_thresholds t ON t.id = c.biomarker_id
  JOIN (VALUES ('BELOW_OPTIMAL'), ('ABOVE_OPTIMAL')) s(status) ON c.condition IN (s.status, 'BOTH')
  WHERE c.is_active GROUP BY ALL
)
SELECT patient_id,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY refer DESC, priority NULLS LAST, biomarker_name, f.id) AS INTEGER) AS position,
       report_id, f.id AS result_id, biomarker_name, value, optimality_status, refer, priority, coalesce(actions, []) AS actions
FROM found f LEFT JOIN advice a ON a.name = f.biomarker_name AND a.status = f.optimality_status
