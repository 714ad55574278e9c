-- Active recommendations fitting each non-optimal result.
WITH r AS (SELECT DISTINCT ON (id) * FROM biomarker_results)
SELECT r.id AS result_id, r.report_id, r.biomarker_name, r.optimality_status, c.id AS recommendation_id,
       c.type, c.description, c.product_name
FROM r
JOIN biomarker_thresholds t ON t.name = r.biomarker_name
JOIN recommendations c ON c.biomarker_id = t.id AND c.is_active
 AND (c.condition = r.optimality_status OR c.condition = 'BOTH')
WHERE r.optimality_status IN ('BELOW_OPTIMAL', 'ABOVE_OPTIMAL')
