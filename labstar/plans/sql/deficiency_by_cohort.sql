-- Below-optimal share per biomarker, age band and sex over the measurement facts.
WITH r AS (SELECT DISTINCT ON (id) * FROM biomarker_results),
f AS (
  SELECT r.biomarker_name, p.sex,
         CASE WHEN p.age IS NULL THEN 'unknown'
              ELSE CAST(p.age - ((p.age % 10) + 10) % 10 AS VARCHAR) || '-' || CAST(p.age - ((p.age % 10) + 10) % 10 + 9 AS VARCHAR) END AS age_band,
         r.optimality_status
  FROM r JOIN analysis_reports a ON a.id = r.report_id JOIN patients p ON p.id = a.patient_id
  WHERE r.biomarker_name IN (SELECT name FROM biomarker_thresholds)
)
SELECT biomarker_name AS biomarker, age_band, sex, count(*) AS measurements,
       count(*) FILTER (WHERE optimality_status = 'BELOW_OPTIMAL') AS below_optimal,
       CAST(((2000 * count(*) FILTER (WHERE optimality_status = 'BELOW_OPTIMAL') + count(*)) // (2 * count(*))) / 10.0 AS DECIMAL(4,1)) AS pct_below_optimal
FROM f GROUP BY ALL
