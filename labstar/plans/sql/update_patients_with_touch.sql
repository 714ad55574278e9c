-- Patients after erasures and the latest accepted change per patient.
WITH gone AS (SELECT DISTINCT patient_id AS id FROM patient_updates WHERE upper(op) = 'DELETE'),
rest AS (SELECT * FROM patients WHERE id NOT IN (SELECT id FROM gone WHERE id IS NOT NULL)),
acc AS (
  SELECT * FROM patient_updates
  WHERE upper(op) = 'UPDATE' AND patient_id IN (SELECT id FROM rest)
    AND (age IS NULL OR age BETWEEN 0 AND 120) AND (sex IS NULL OR sex IN ('M', 'F'))
  QUALIFY row_number() OVER (PARTITION BY patient_id
                             ORDER BY changed_at DESC, age DESC NULLS LAST, sex DESC NULLS LAST, segment DESC NULLS LAST) = 1
)
SELECT p.id, p.pseudonym,
       CASE WHEN a.patient_id IS NOT NULL THEN a.age ELSE p.age END AS age,
       CASE WHEN a.patient_id IS NOT NULL THEN a.sex ELSE p.sex END AS sex,
       CASE WHEN a.patient_id IS NOT NULL THEN a.segment ELSE p.segment END AS segment,
       p.created_at,
       CASE WHEN a.patient_id IS NOT NULL THEN TIMESTAMPTZ '2026-06-08 00:00:00+00' ELSE p.updated_at END AS updated_at
FROM rest p LEFT JOIN acc a ON a.patient_id = p.id
