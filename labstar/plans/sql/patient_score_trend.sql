-- First and latest scored report per patient.
WITH s AS (
  SELECT a.*, count(*) OVER (PARTITION BY patient_id) AS n,
         row_number() OVER (PARTITION BY patient_id ORDER BY report_date, created_at, id) AS first_rn,
         row_number() OVER (PARTITION BY patient_id ORDER BY report_date DESC, created_at DESC, id DESC) AS last_rn
  FROM analysis_reports a
  WHERE patient_id IN (SELECT id FROM patients) AND report_date IS NOT NULL AND optimality_score IS NOT NULL
)
SELECT f.patient_id, f.n AS scored_reports, f.optimality_score AS first_score, l.optimality_score AS last_score,
       CAST(l.optimality_score - f.optimality_score AS DECIMAL(6,2)) AS change,
       CAST(l.report_date - f.report_date AS INTEGER) AS days
FROM s f JOIN s l ON f.patient_id = l.patient_id AND f.first_rn = 1 AND l.last_rn = 1
WHERE f.n >= 2
