-- Patients ranked by red-flagged results.
WITH f AS (
  SELECT a.patient_id, x.report_id
  FROM (SELECT DISTINCT ON (id) * FROM biomarker_results) x
  JOIN analysis_reports a ON a.id = x.report_id
  WHERE x.is_red_flag AND a.patient_id IN (SELECT id FROM patients)
), c AS (
  SELECT patient_id, count(*) AS red_flags, count(DISTINCT report_id) AS reports FROM f GROUP BY patient_id
)
SELECT CAST(row_number() OVER (ORDER BY red_flags DESC, patient_id) AS INTEGER) AS rank, c.patient_id,
       (SELECT min(pseudonym) FROM patients p WHERE p.id = c.patient_id) AS pseudonym, red_flags, reports
FROM c ORDER BY red_flags DESC, patient_id LIMIT 100
