-- Each report's stored score and red flags beside those under the current rules.
WITH r AS (SELECT DISTINCT ON (id) * FROM biomarker_results),
flags AS (SELECT biomarker_name AS name, max(red_flag_low) AS low, min(red_flag_high) AS high FROM red_flag_thresholds GROUP BY 1),
now AS (
  SELECT r.report_id,
         CASE WHEN t.id IS NULL THEN r.optimality_status = 'OPTIMAL'
              ELSE r.value BETWEEN coalesce(optimal_min, 0) AND coalesce(optimal_max, coalesce(optimal_min, 0) + 1) END AS optimal,
         CASE WHEN t.id IS NULL THEN r.is_red_flag ELSE r.value < f.low OR r.value > f.high END AS flagged
  FROM r LEFT JOIN biomarker_thresholds t ON t.name = r.biomarker_name AND t.is_active LEFT JOIN flags f ON f.name = r.biomarker_name
),
per AS (
  SELECT report_id, count(*) AS n, 10000 * count(*) FILTER (WHERE optimal) AS part, count(*) FILTER (WHERE flagged) AS flags
  FROM now GROUP BY 1
),
scored AS (
  SELECT *, CAST((part // n + CASE WHEN 2 * (part % n) > n OR (2 * (part % n) = n AND (part // n) % 2 = 1) THEN 1 ELSE 0 END) / 100.0
                 AS DECIMAL(5,2)) AS score
  FROM per
)
SELECT a.id AS report_id, n AS results, a.optimality_score AS old_score, score AS new_score, a.red_flag_count AS old_red_flags,
       flags AS new_red_flags, score IS DISTINCT FROM a.optimality_score OR flags IS DISTINCT FROM a.red_flag_count AS changed
FROM analysis_reports a JOIN scored s ON s.report_id = a.id
