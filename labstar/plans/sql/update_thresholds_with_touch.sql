-- Rules after applying the latest sheet line per name.
WITH s AS (
  SELECT * FROM rule_sheet QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no DESC) = 1
), ok AS (SELECT * FROM s WHERE priority IS NULL OR priority BETWEEN 1 AND 5)
SELECT t.id, t.name,
       CASE WHEN o.name IS NOT NULL THEN o.unit ELSE t.unit END AS unit,
       CASE WHEN o.name IS NOT NULL THEN o.category ELSE t.category END AS category,
       CASE WHEN o.name IS NOT NULL THEN CAST(round(o.optimal_min, 4) AS DECIMAL(12,4)) ELSE t.optimal_min END AS optimal_min,
       CASE WHEN o.name IS NOT NULL THEN CAST(round(o.optimal_max, 4) AS DECIMAL(12,4)) ELSE t.optimal_max END AS optimal_max,
       CASE WHEN o.name IS NOT NULL THEN CAST(round(o.lab_min, 4) AS DECIMAL(12,4)) ELSE t.lab_ref_min END AS lab_ref_min,
       CASE WHEN o.name IS NOT NULL THEN CAST(round(o.lab_max, 4) AS DECIMAL(12,4)) ELSE t.lab_ref_max END AS lab_ref_max,
       CASE WHEN o.name IS NOT NULL THEN o.priority ELSE t.priority END AS priority,
       t.is_active,
       CASE WHEN o.name IS NOT NULL THEN TIMESTAMPTZ '2026-06-08 00:00:00+00' ELSE t.updated_at END AS updated_at
FROM biomarker_thresholds t LEFT JOIN ok o ON o.name = t.name
