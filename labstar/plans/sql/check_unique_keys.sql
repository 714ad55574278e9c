-- Duplicated primary and unique key values.
WITH k AS (
  SELECT 'biomarker_thresholds' AS t, 'id' AS c, id AS v FROM biomarker_thresholds
  UNION ALL SELECT 'biomarker_thresholds', 'name', name FROM biomarker_thresholds
  UNION ALL SELECT 'red_flag_thresholds', 'id', id FROM red_flag_thresholds
  UNION ALL SELECT 'red_flag_thresholds', 'biomarker_name', biomarker_name FROM red_flag_thresholds
  UNION ALL SELECT 'recommendations', 'id', id FROM recommendations
  UNION ALL SELECT 'patients', 'id', id FROM patients
  UNION ALL SELECT 'patients', 'pseudonym', pseudonym FROM patients
  UNION ALL SELECT 'analysis_reports', 'id', id FROM analysis_reports
  UNION ALL SELECT 'biomarker_results', 'id', id FROM biomarker_results
)
SELECT t AS table_name, c AS key_column, v AS key_value, count(*) AS occurrences
FROM k WHERE v IS NOT NULL GROUP BY ALL HAVING count(*) > 1
