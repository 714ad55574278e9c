-- Reports in which two biomarkers are both below optimal.
WITH b AS (
  SELECT DISTINCT report_id, biomarker_name
  FROM (SELECT DISTINCT ON (id) * FROM biomarker_results) WHERE optimality_status = 'BELOW_OPTIMAL'
)
SELECT x.biomarker_name AS biomarker_a, y.biomarker_name AS biomarker_b, count(*) AS reports
FROM b x JOIN b y ON x.report_id = y.report_id AND x.biomarker_name < y.biomarker_name
GROUP BY ALL
