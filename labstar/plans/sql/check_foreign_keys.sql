-- Orphan rows whose non-NULL foreign key has no parent.
SELECT DISTINCT 'recommendations' AS table_name, 'biomarker_id' AS fk_column, id AS row_id, biomarker_id AS missing_value
FROM recommendations WHERE biomarker_id IS NOT NULL AND biomarker_id NOT IN (SELECT id FROM biomarker_thresholds)
UNION
SELECT DISTINCT 'analysis_reports', 'patient_id', id, patient_id
FROM analysis_reports WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients)
UNION
SELECT DISTINCT 'biomarker_results', 'report_id', id, report_id
FROM biomarker_results WHERE report_id IS NOT NULL AND report_id NOT IN (SELECT id FROM analysis_reports)
