-- Results whose unit differs from their rule's unit.
WITH r AS (SELECT DISTINCT ON (id) * FROM biomarker_results)
SELECT r.biomarker_name, r.unit AS result_unit, t.unit AS rule_unit, count(*) AS results
FROM r JOIN biomarker_thresholds t ON t.name = r.biomarker_name
WHERE r.unit IS DISTINCT FROM t.unit
GROUP BY ALL
