-- Rejected submissions and measurements with their reason.
WITH rules AS (SELECT DISTINCT name FROM biomarker_thresholds WHERE is_active),
rows AS (SELECT DISTINCT * FROM submissions),
judged AS (
  SELECT r.*, r.report_id IN (SELECT id FROM analysis_reports) AS stored,
         (r.patient_id IS NULL OR r.patient_id IN (SELECT id FROM patients)
          OR (r.patient IS NOT NULL AND (r.patient.age IS NULL OR r.patient.age BETWEEN 0 AND 120)
              AND (r.patient.sex IS NULL OR r.patient.sex IN ('M', 'F')))) AS subject_ok
  FROM rows r
), m AS (
  SELECT j.*, unnest(measurements) AS x FROM judged j
), mr AS (
  SELECT m.*, CASE WHEN x.biomarker_name IS NULL OR x.biomarker_name NOT IN (SELECT name FROM rules) THEN 'unknown_biomarker'
                   WHEN x.value IS NOT NULL AND NOT abs(x.value) < 100000000 THEN 'value_out_of_range' END AS reason
  FROM m
), kept AS (
  SELECT report_id, patient_id, patient, lab_name, report_date, received_at, biological_age, extraction_confidence,
         count(*) FILTER (WHERE reason IS NULL) AS k
  FROM mr GROUP BY ALL
)
SELECT DISTINCT report_id, x.id AS measurement_id, reason FROM mr WHERE NOT stored AND reason IS NOT NULL
UNION
SELECT DISTINCT j.report_id, NULL AS measurement_id,
       CASE WHEN stored THEN 'already_stored' WHEN NOT subject_ok THEN 'invalid_subject'
            WHEN coalesce(k.k, 0) = 0 THEN 'no_matched_measurement' END AS reason
FROM judged j LEFT JOIN kept k
  ON k.report_id = j.report_id AND k.patient_id IS NOT DISTINCT FROM j.patient_id AND k.patient IS NOT DISTINCT FROM j.patient
 AND k.lab_name IS NOT DISTINCT FROM j.lab_name AND k.report_date = j.report_date AND k.received_at = j.received_at
 AND k.biological_age IS NOT DISTINCT FROM j.biological_age AND k.extraction_confidence IS NOT DISTINCT FROM j.extraction_confidence
WHERE stored OR NOT subject_ok OR coalesce(k.k, 0) = 0
