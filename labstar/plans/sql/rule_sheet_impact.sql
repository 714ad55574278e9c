-- Stored results and patients that the rule sheet would reclassify.
WITH last AS (SELECT * FROM rule_sheet QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no DESC) = 1),
first AS (SELECT * FROM rule_sheet QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no) = 1),
band AS (
  SELECT t.name, false AS is_new, t.optimal_min AS old_min, t.optimal_max AS old_max, true AS has_old,
         CASE WHEN l.name IS NULL THEN t.optimal_min ELSE CAST(round(l.optimal_min, 4) AS DECIMAL(12,4)) END AS new_min,
         CASE WHEN l.name IS NULL THEN t.optimal_max ELSE CAST(round(l.optimal_max, 4) AS DECIMAL(12,4)) END AS new_max
  FROM biomarker_thresholds t LEFT JOIN last l ON l.name = t.name AND (l.priority IS NULL OR l.priority BETWEEN 1 AND 5)
  WHERE t.is_active
  UNION ALL
  SELECT name, true, NULL, NULL, false, CAST(round(optimal_min, 4) AS DECIMAL(12,4)), CAST(round(optimal_max, 4) AS DECIMAL(12,4))
  FROM first WHERE name NOT IN (SELECT name FROM biomarker_thresholds) AND (priority IS NULL OR priority BETWEEN 1 AND 5) AND length(name) <= 200
), judged AS (
  SELECT b.name, b.is_new, p.patient_id,
         CASE WHEN NOT has_old OR value IS NULL THEN NULL WHEN value < coalesce(old_min, 0) THEN 'BELOW'
              WHEN value > coalesce(old_max, coalesce(old_min, 0) + 1) THEN 'ABOVE' ELSE 'OPTIMAL' END AS old,
         CASE WHEN value IS NULL THEN NULL WHEN value < coalesce(new_min, 0) THEN 'BELOW'
              WHEN value > coalesce(new_max, coalesce(new_min, 0) + 1) THEN 'ABOVE' ELSE 'OPTIMAL' END AS new
  FROM (SELECT DISTINCT ON (id) * FROM biomarker_results) r JOIN band b ON b.name = r.biomarker_name
  LEFT JOIN analysis_reports p ON p.id = r.report_id
)
SELECT name AS biomarker_name, is_new, count(*) AS results,
       count(*) FILTER (old = 'BELOW') AS below_old, count(*) FILTER (new = 'BELOW') AS below_new,
       count(*) FILTER (old = 'ABOVE') AS above_old, count(*) FILTER (new = 'ABOVE') AS above_new,
       count(*) FILTER (old IS DISTINCT FROM new) AS changed,
       count(DISTINCT patient_id) FILTER (old IS DISTINCT FROM new) AS patients
FROM judged GROUP BY name, is_new
