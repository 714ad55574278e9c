-- Per erased patient, the report and result rows removed with the patient.
WITH gone AS (
  SELECT DISTINCT patient_id FROM patient_updates
  WHERE upper(op) = 'DELETE' AND patient_id IN (SELECT id FROM patients)
), gone_reports AS (
  SELECT a.id AS report_id, a.patient_id FROM analysis_reports a JOIN gone g ON g.patient_id = a.patient_id
)
SELECT g.patient_id,
       (SELECT count(*) FROM gone_reports r WHERE r.patient_id = g.patient_id) AS report_rows_removed,
       (SELECT count(*) FROM biomarker_results b
         WHERE b.report_id IN (SELECT report_id FROM gone_reports r WHERE r.patient_id = g.patient_id)) AS result_rows_removed
FROM gone g
