-- Subjects first seen in submissions that can be inserted into patients.
WITH candidate AS (
  SELECT patient_id AS id, received_at, patient.pseudonym AS pseudonym, patient.age AS age, patient.sex AS sex, patient.segment AS segment
  FROM submissions
  WHERE patient IS NOT NULL AND patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients)
), winner AS (
  SELECT * FROM candidate
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, pseudonym NULLS FIRST, age NULLS FIRST, sex NULLS FIRST, segment NULLS FIRST) = 1
), valid AS (
  SELECT * FROM winner
  WHERE (age IS NULL OR age BETWEEN 0 AND 120) AND (sex IS NULL OR sex IN ('M', 'F'))
    AND pseudonym IS NOT NULL AND length(pseudonym) <= 40
    AND pseudonym NOT IN (SELECT pseudonym FROM patients WHERE pseudonym IS NOT NULL)
)
SELECT id, pseudonym, age, sex, segment FROM valid
QUALIFY row_number() OVER (PARTITION BY pseudonym ORDER BY received_at, id) = 1
