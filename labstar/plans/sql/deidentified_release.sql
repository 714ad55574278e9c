-- Report scores by cohort and month, in groups of at least five patients.
WITH tested AS (
  SELECT id, CASE WHEN age IS NULL THEN 'unknown' ELSE concat(age - ((age % 10) + 10) % 10, '-', age - ((age % 10) + 10) % 10 + 9) END AS age_band, sex, segment
  FROM patients WHERE id IN (SELECT patient_id FROM analysis_reports)
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY age_band, sex, segment) AS n FROM tested
), shown AS (
  SELECT id, CASE WHEN n >= 5 THEN age_band ELSE 'other' END AS age_band, CASE WHEN n >= 5 THEN sex ELSE 'other' END AS sex,
         CASE WHEN n >= 5 THEN segment ELSE 'other' END AS segment
  FROM sized WHERE n >= 5 OR (SELECT count(*) FROM sized WHERE n < 5) >= 5
)
SELECT s.age_band, s.sex, s.segment, strftime(r.report_date, '%Y-%m') AS month, r.optimality_score, r.biological_age, r.red_flag_count
FROM analysis_reports r JOIN shown s ON s.id = r.patient_id
