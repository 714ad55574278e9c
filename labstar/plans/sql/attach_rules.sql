-- Each distinct submitted measurement with its active rule and raw red-flag rows.
WITH rows AS (SELECT DISTINCT * FROM submissions),
m AS (SELECT report_id, unnest(measurements) AS x FROM rows),
rules AS (SELECT name, unit, optimal_min, optimal_max FROM biomarker_thresholds WHERE is_active)
SELECT m.report_id, x.id AS measurement_id, x.biomarker_name, x.value,
       r.name IS NOT NULL AS matched, r.unit, r.optimal_min, r.optimal_max, f.red_flag_low, f.red_flag_high
FROM m LEFT JOIN rules r ON r.name = x.biomarker_name
LEFT JOIN red_flag_thresholds f ON f.biomarker_name = x.biomarker_name
