-- Stored statuses that differ from the current rule's classification.
WITH r AS (SELECT DISTINCT ON (id) * FROM biomarker_results),
c AS (
  SELECT r.id AS result_id, r.biomarker_name, r.value, r.optimality_status AS stored_status,
         CASE WHEN r.value < coalesce(t.optimal_min, 0) THEN 'BELOW_OPTIMAL'
              WHEN r.value > coalesce(t.optimal_max, coalesce(t.optimal_min, 0) + 1) THEN 'ABOVE_OPTIMAL'
              ELSE 'OPTIMAL' END AS current_status
  FROM r JOIN biomarker_thresholds t ON t.name = r.biomarker_name AND t.is_active
  WHERE r.value IS NOT NULL
)
SELECT * FROM c WHERE stored_status IS DISTINCT FROM current_status
