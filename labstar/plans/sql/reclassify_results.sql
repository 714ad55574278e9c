-- Stored results classified again under the current active rules.
WITH r AS (SELECT DISTINCT ON (id) * FROM biomarker_results),
rules AS (
  SELECT name, optimal_min, optimal_max, coalesce(optimal_min, 0) AS lo,
         coalesce(optimal_max, coalesce(optimal_min, 0) + 1) AS hi
  FROM biomarker_thresholds WHERE is_active
),
flags AS (SELECT biomarker_name AS name, max(red_flag_low) AS low, min(red_flag_high) AS high FROM red_flag_thresholds GROUP BY 1)
SELECT r.id AS result_id, r.report_id, r.biomarker_name, r.value,
       CASE WHEN r.value IS NULL THEN NULL WHEN r.value < lo THEN 'BELOW_OPTIMAL' WHEN r.value > hi THEN 'ABOVE_OPTIMAL' ELSE 'OPTIMAL' END AS optimality_status,
       coalesce(r.value < f.low, false) OR coalesce(r.value > f.high, false) AS is_red_flag,
       CAST(CASE WHEN r.value < t.optimal_min THEN t.optimal_min - r.value
                 WHEN r.value > t.optimal_max THEN r.value - t.optimal_max ELSE 0 END AS DECIMAL(12,4)) AS optimality_gap
FROM r JOIN rules t ON t.name = r.biomarker_name LEFT JOIN flags f ON f.name = r.biomarker_name
