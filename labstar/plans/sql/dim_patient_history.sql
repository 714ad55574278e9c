-- Versions of each remaining patient's cohort attributes, with the reports stored while each held.
WITH remaining AS (
  SELECT * FROM patients WHERE id NOT IN (SELECT patient_id FROM patient_updates WHERE upper(op) = 'DELETE')
), changes AS (
  SELECT patient_id, changed_at, age, sex, segment FROM patient_updates
  WHERE upper(op) = 'UPDATE' AND (age IS NULL OR age BETWEEN 0 AND 120) AND (sex IS NULL OR sex IN ('M', 'F'))
    AND patient_id IN (SELECT id FROM remaining)
  QUALIFY row_number() OVER (PARTITION BY patient_id, changed_at ORDER BY age DESC NULLS LAST, sex DESC NULLS LAST, segment DESC NULLS LAST) = 1
), states AS (
  SELECT patient_id, since, sex, segment,
         CASE WHEN age IS NULL THEN 'unknown' ELSE concat(age - ((age % 10) + 10) % 10, '-', age - ((age % 10) + 10) % 10 + 9) END AS age_band
  FROM (SELECT id AS patient_id, NULL::TIMESTAMP AS since, age, sex, segment FROM remaining UNION ALL SELECT patient_id, changed_at, age, sex, segment FROM changes)
), versions AS (
  SELECT * FROM states
  QUALIFY since IS NULL OR (age_band, coalesce(sex, '-'), coalesce(segment, '<none>')) IS DISTINCT FROM
    lag((age_band, coalesce(sex, '-'), coalesce(segment, '<none>'))) OVER (PARTITION BY patient_id ORDER BY since NULLS FIRST)
), held AS (
  SELECT patient_id, row_number() OVER w AS version, age_band, sex, segment, since AS valid_from, lead(since) OVER w AS valid_to
  FROM versions WINDOW w AS (PARTITION BY patient_id ORDER BY since NULLS FIRST)
)
SELECT h.patient_id, h.version, h.age_band, h.sex, h.segment, h.valid_from, h.valid_to, count(r.id) AS reports
FROM held h LEFT JOIN analysis_reports r
  ON r.patient_id = h.patient_id AND (h.valid_from IS NULL OR r.created_at >= h.valid_from) AND (h.valid_to IS NULL OR r.created_at < h.valid_to)
GROUP BY ALL
