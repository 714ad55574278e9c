-- The catalogue plus new sheet names taken from their first line.
WITH f AS (SELECT * FROM rule_sheet QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no) = 1)
SELECT name, unit, category, optimal_min, optimal_max, lab_ref_min, lab_ref_max, priority, version, is_active, 'existing' AS source
FROM biomarker_thresholds
UNION ALL
SELECT name, unit, category, CAST(round(optimal_min, 4) AS DECIMAL(12,4)), CAST(round(optimal_max, 4) AS DECIMAL(12,4)),
       CAST(round(lab_min, 4) AS DECIMAL(12,4)), CAST(round(lab_max, 4) AS DECIMAL(12,4)), priority, '1.0', true, 'sheet'
FROM f
WHERE name NOT IN (SELECT name FROM biomarker_thresholds)
  AND (priority IS NULL OR priority BETWEEN 1 AND 5) AND length(name) <= 200
