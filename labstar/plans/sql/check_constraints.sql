-- Declared NOT NULL, length and CHECK constraint violations of the operational tables.
WITH v AS (
  SELECT 'biomarker_thresholds' AS t, id, 'not_null' AS c, 'name' AS col FROM biomarker_thresholds WHERE name IS NULL
  UNION ALL SELECT 'biomarker_thresholds', id, 'too_long', 'name' FROM biomarker_thresholds WHERE length(name) > 200
  UNION ALL SELECT 'biomarker_thresholds', id, 'too_long', 'unit' FROM biomarker_thresholds WHERE length(unit) > 50
  UNION ALL SELECT 'biomarker_thresholds', id, 'too_long', 'category' FROM biomarker_thresholds WHERE length(category) > 100
  UNION ALL SELECT 'biomarker_thresholds', id, 'too_long', 'version' FROM biomarker_thresholds WHERE length(version) > 20
  UNION ALL SELECT 'biomarker_thresholds', id, 'priority_range', 'priority' FROM biomarker_thresholds WHERE NOT priority BETWEEN 1 AND 5
  UNION ALL SELECT 'red_flag_thresholds', id, 'not_null', 'biomarker_name' FROM red_flag_thresholds WHERE biomarker_name IS NULL
  UNION ALL SELECT 'red_flag_thresholds', id, 'not_null', 'urgency' FROM red_flag_thresholds WHERE urgency IS NULL
  UNION ALL SELECT 'red_flag_thresholds', id, 'too_long', 'biomarker_name' FROM red_flag_thresholds WHERE length(biomarker_name) > 200
  UNION ALL SELECT 'red_flag_thresholds', id, 'too_long', 'unit' FROM red_flag_thresholds WHERE length(unit) > 50
  UNION ALL SELECT 'red_flag_thresholds', id, 'too_long', 'urgency' FROM red_flag_thresholds WHERE length(urgency) > 20
  UNION ALL SELECT 'red_flag_thresholds', id, 'too_long', 'validated_by' FROM red_flag_thresholds WHERE length(validated_by) > 200
  UNION ALL SELECT 'red_flag_thresholds', id, 'urgency_value', 'urgency' FROM red_flag_thresholds WHERE urgency NOT IN ('URGENT', 'HIGH', 'MEDIUM')
  UNION ALL SELECT 'recommendations', id, 'not_null', 'biomarker_id' FROM recommendations WHERE biomarker_id IS NULL
  UNION ALL SELECT 'recommendations', id, 'not_null', 'type' FROM recommendations WHERE type IS NULL
  UNION ALL SELECT 'recommendations', id, 'not_null', 'description' FROM recommendations WHERE description IS NULL
  UNION ALL SELECT 'recommendations', id, 'too_long', 'type' FROM recommendations WHERE length(type) > 20
  UNION ALL SELECT 'recommendations', id, 'too_long', 'condition' FROM recommendations WHERE length(condition) > 20
  UNION ALL SELECT 'recommendations', id, 'too_long', 'product_name' FROM recommendations WHERE length(product_name) > 200
  UNION ALL SELECT 'recommendations', id, 'type_value', 'type' FROM recommendations WHERE type NOT IN ('cure', 'diet', 'lifestyle')
  UNION ALL SELECT 'recommendations', id, 'condition_value', 'condition' FROM recommendations WHERE condition NOT IN ('BELOW_OPTIMAL', 'ABOVE_OPTIMAL', 'BOTH')
  UNION ALL SELECT 'patients', id, 'not_null', 'pseudonym' FROM patients WHERE pseudonym IS NULL
  UNION ALL SELECT 'patients', id, 'too_long', 'pseudonym' FROM patients WHERE length(pseudonym) > 40
  UNION ALL SELECT 'patients', id, 'too_long', 'sex' FROM patients WHERE length(sex) > 1
  UNION ALL SELECT 'patients', id, 'too_long', 'segment' FROM patients WHERE length(segment) > 40
  UNION ALL SELECT 'patients', id, 'age_range', 'age' FROM patients WHERE NOT age BETWEEN 0 AND 120
  UNION ALL SELECT 'patients', id, 'sex_value', 'sex' FROM patients WHERE sex NOT IN ('M', 'F')
  UNION ALL SELECT 'analysis_reports', id, 'not_null', 'report_date' FROM analysis_reports WHERE report_date IS NULL
  UNION ALL SELECT 'analysis_reports', id, 'too_long', 'lab_name' FROM analysis_reports WHERE length(lab_name) > 100
  UNION ALL SELECT 'biomarker_results', id, 'not_null', 'report_id' FROM biomarker_results WHERE report_id IS NULL
  UNION ALL SELECT 'biomarker_results', id, 'not_null', 'biomarker_name' FROM biomarker_results WHERE biomarker_name IS NULL
  UNION ALL SELECT 'biomarker_results', id, 'too_long', 'biomarker_name' FROM biomarker_results WHERE length(biomarker_name) > 200
  UNION ALL SELECT 'biomarker_results', id, 'too_long', 'unit' FROM biomarker_results WHERE length(unit) > 50
  UNION ALL SELECT 'biomarker_results', id, 'too_long', 'lab_status' FROM biomarker_results WHERE length(lab_status) > 20
  UNION ALL SELECT 'biomarker_results', id, 'too_long', 'optimality_status' FROM biomarker_results WHERE length(optimality_status) > 20
)
SELECT DISTINCT t AS table_name, id AS row_id, c AS constraint_name, col AS column_name FROM v
