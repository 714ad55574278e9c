-- Report ids sent more than once or already stored.
WITH per AS (
  SELECT report_id, count(*) AS copies FROM submissions GROUP BY 1
), versions AS (
  SELECT report_id, count(*) AS versions FROM (SELECT DISTINCT * FROM submissions) GROUP BY 1
)
SELECT p.report_id, p.copies, v.versions, p.report_id IN (SELECT id FROM analysis_reports) AS already_stored
FROM per p JOIN versions v USING (report_id)
WHERE p.copies > 1 OR p.report_id IN (SELECT id FROM analysis_reports)
