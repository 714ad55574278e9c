-- Rows removed and kept per table when requested patients are erased with their reports and results.
WITH gone AS (
  SELECT DISTINCT patient_id AS id FROM patient_updates
  WHERE upper(op) = 'DELETE' AND patient_id IN (SELECT id FROM patients)
), gone_reports AS (
  SELECT id FROM analysis_reports WHERE patient_id IN (SELECT id FROM gone)
)
SELECT 'patients' AS table_name, count(*) FILTER (WHERE id IN (SELECT id FROM gone)) AS deleted,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM gone)) AS remaining FROM patients
UNION ALL
SELECT 'analysis_reports', count(*) FILTER (WHERE id IN (SELECT id FROM gone_reports)),
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM gone_reports)) FROM analysis_reports
UNION ALL
SELECT 'biomarker_results', count(*) FILTER (WHERE report_id IN (SELECT id FROM gone_reports)),
       count(*) FILTER (WHERE report_id IS NULL OR report_id NOT IN (SELECT id FROM gone_reports)) FROM biomarker_results
