-- Load audit: distinct report dates, report facts and measurement facts.
SELECT
  (SELECT count(DISTINCT report_date) FROM analysis_reports) AS dim_date,
  (SELECT count(*) FROM analysis_reports WHERE patient_id IN (SELECT id FROM patients)) AS fact_analysis,
  (SELECT count(DISTINCT r.id) FROM biomarker_results r
     WHERE r.report_id IN (SELECT id FROM analysis_reports WHERE patient_id IN (SELECT id FROM patients))
       AND r.biomarker_name IN (SELECT name FROM biomarker_thresholds)) AS fact_biomarker_measurement
