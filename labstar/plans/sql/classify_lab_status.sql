-- Stored results against the lab reference range of the active rule.
WITH r AS (SELECT DISTINCT ON (id) * FROM biomarker_results)
SELECT r.id AS result_id, r.biomarker_name, r.value,
       CASE WHEN r.value IS NULL THEN NULL WHEN r.value < t.lab_ref_min THEN 'LOW'
            WHEN r.value > t.lab_ref_max THEN 'HIGH' ELSE 'NORMAL' END AS lab_status
FROM r JOIN biomarker_thresholds t ON t.name = r.biomarker_name AND t.is_active
