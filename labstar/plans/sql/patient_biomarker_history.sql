-- Latest and previous value per patient and biomarker.
WITH r AS (
  SELECT x.id, x.biomarker_name, x.value, x.created_at, a.patient_id, a.report_date
  FROM (SELECT DISTINCT ON (id) * FROM biomarker_results) x
  JOIN analysis_reports a ON a.id = x.report_id
  WHERE x.value IS NOT NULL AND a.report_date IS NOT NULL AND a.patient_id IN (SELECT id FROM patients)
), o AS (
  SELECT *, count(*) OVER w AS measurements,
         row_number() OVER (PARTITION BY patient_id, biomarker_name ORDER BY report_date DESC, created_at DESC, id DESC) AS rn
  FROM r WINDOW w AS (PARTITION BY patient_id, biomarker_name)
)
SELECT l.patient_id, l.biomarker_name, l.measurements, l.report_date AS latest_date, l.value AS latest_value,
       p.value AS previous_value, CAST(l.value - p.value AS DECIMAL(13,4)) AS change
FROM o l LEFT JOIN o p ON p.patient_id = l.patient_id AND p.biomarker_name = l.biomarker_name AND p.rn = 2
WHERE l.rn = 1
