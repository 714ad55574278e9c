-- Active rules with effective band and same-named red-flag rows.
SELECT t.name, t.unit, t.category, t.optimal_min, t.optimal_max,
       CAST(coalesce(t.optimal_min, 0) AS DECIMAL(12,4)) AS effective_min,
       CAST(coalesce(t.optimal_max, coalesce(t.optimal_min, 0) + 1) AS DECIMAL(12,4)) AS effective_max,
       f.id AS red_flag_id, f.red_flag_low, f.red_flag_high
FROM biomarker_thresholds t LEFT JOIN red_flag_thresholds f ON f.biomarker_name = t.name
WHERE t.is_active
