-- Rows inserted per rule table by one merge of the rule sheet.
WITH f AS (SELECT * FROM rule_sheet QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no) = 1),
nt AS (
  SELECT name FROM f WHERE name NOT IN (SELECT name FROM biomarker_thresholds)
   AND (priority IS NULL OR priority BETWEEN 1 AND 5) AND length(name) <= 200
),
fr AS (
  SELECT * FROM rule_sheet WHERE red_low IS NOT NULL OR red_high IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no) = 1
)
SELECT 'biomarker_thresholds' AS table_name, (SELECT count(*) FROM nt) AS rows_inserted
UNION ALL
SELECT 'red_flag_thresholds', (SELECT count(*) FROM fr WHERE name NOT IN (SELECT biomarker_name FROM red_flag_thresholds))
UNION ALL
SELECT 'recommendations', CASE WHEN (SELECT count(*) FROM recommendations) = 0
                               THEN (SELECT count(*) FROM biomarker_thresholds) + (SELECT count(*) FROM nt) ELSE 0 END
