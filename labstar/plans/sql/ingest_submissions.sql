-- Receipts of an ingest of all submissions.
WITH rules AS (
  SELECT name, unit, coalesce(optimal_min, 0) AS lo, coalesce(optimal_max, coalesce(optimal_min, 0) + 1) AS hi
  FROM biomarker_thresholds WHERE is_active
), flags AS (
  SELECT biomarker_name AS name, max(red_flag_low) AS low, min(red_flag_high) AS high FROM red_flag_thresholds GROUP BY 1
), subs AS (
  SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY received_at) = 1
), fresh AS (
  SELECT * FROM subs WHERE report_id NOT IN (SELECT id FROM analysis_reports)
), ok AS (
  SELECT * FROM fresh
  WHERE patient_id IS NULL OR patient_id IN (SELECT id FROM patients)
     OR (patient IS NOT NULL AND (patient.age IS NULL OR patient.age BETWEEN 0 AND 120)
         AND (patient.sex IS NULL OR patient.sex IN ('M', 'F')))
), m AS (
  SELECT report_id, unnest(measurements) AS x FROM ok
), k AS (
  SELECT m.report_id, TRY_CAST(x.value AS DECIMAL(12,4)) AS v, r.lo, r.hi, f.low, f.high
  FROM m JOIN rules r ON r.name = x.biomarker_name LEFT JOIN flags f ON f.name = r.name
  WHERE x.value IS NULL OR abs(x.value) < 100000000
), c AS (
  SELECT report_id,
         CASE WHEN v IS NULL THEN NULL WHEN v < lo THEN 'B' WHEN v > hi THEN 'A' ELSE 'O' END AS st,
         coalesce(v < low, false) OR coalesce(v > high, false) AS rf
  FROM k
), t AS (
  SELECT report_id, count(*) AS n, count(*) FILTER (WHERE rf) AS red, count(*) FILTER (WHERE st = 'O') AS opt
  FROM c GROUP BY 1
)
SELECT o.report_id, o.lab_name,
       CAST(((10000 * opt) // n + CASE WHEN 2 * ((10000 * opt) % n) > n THEN 1
                                       WHEN 2 * ((10000 * opt) % n) = n AND ((10000 * opt) // n) % 2 = 1 THEN 1
                                       ELSE 0 END) / 100.0 AS DECIMAL(5,2)) AS optimality_score,
       o.biological_age, CAST(red AS INTEGER) AS red_flags, CAST(n AS INTEGER) AS biomarkers
FROM ok o JOIN t USING (report_id)
