-- Latest dated report per patient.
WITH dated AS (
  SELECT a.*, count(*) OVER (PARTITION BY patient_id) AS reports,
         row_number() OVER (PARTITION BY patient_id ORDER BY report_date DESC, created_at DESC, id DESC) AS rn
  FROM analysis_reports a
  WHERE report_date IS NOT NULL AND patient_id IN (SELECT id FROM patients)
)
SELECT patient_id, reports, id AS report_id, report_date, lab_name, optimality_score, has_red_flags
FROM dated WHERE rn = 1
