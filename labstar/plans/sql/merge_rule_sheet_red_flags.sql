-- Red-flag bounds plus sheet bounds for names without a red-flag row.
WITH f AS (
  SELECT * FROM rule_sheet WHERE red_low IS NOT NULL OR red_high IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no) = 1
)
SELECT biomarker_name, unit, red_flag_low, red_flag_high, urgency, is_active, 'existing' AS source FROM red_flag_thresholds
UNION ALL
SELECT name, unit, CAST(round(red_low, 4) AS DECIMAL(12,4)), CAST(round(red_high, 4) AS DECIMAL(12,4)), 'HIGH', true, 'sheet'
FROM f WHERE name NOT IN (SELECT biomarker_name FROM red_flag_thresholds)
