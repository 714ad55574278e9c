-- Red-flagged results with pseudonym and safety-rule details.
WITH r AS (SELECT DISTINCT ON (id) * FROM biomarker_results)
SELECT r.id AS result_id, r.report_id, a.report_date, a.patient_id, p.pseudonym, r.biomarker_name, r.value,
       f.id AS red_flag_id, f.urgency, f.message, f.validated_by
FROM r JOIN analysis_reports a ON a.id = r.report_id
LEFT JOIN patients p ON p.id = a.patient_id
LEFT JOIN red_flag_thresholds f ON f.biomarker_name = r.biomarker_name
WHERE r.is_red_flag
