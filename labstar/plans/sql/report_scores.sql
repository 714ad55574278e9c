-- Per report: totals, optimal count, red flags and half-even score from stored results.
WITH r AS (SELECT DISTINCT ON (id) * FROM biomarker_results),
t AS (
  SELECT report_id, count(*) AS total_biomarkers,
         count(*) FILTER (WHERE optimality_status = 'OPTIMAL') AS optimal,
         count(*) FILTER (WHERE is_red_flag) AS red_flag_count
  FROM r GROUP BY 1
)
SELECT report_id, total_biomarkers, optimal, red_flag_count, red_flag_count > 0 AS has_red_flags,
       CAST(((10000 * optimal) // total_biomarkers
             + CASE WHEN 2 * ((10000 * optimal) % total_biomarkers) > total_biomarkers THEN 1
                    WHEN 2 * ((10000 * optimal) % total_biomarkers) = total_biomarkers
                         AND ((10000 * optimal) // total_biomarkers) % 2 = 1 THEN 1 ELSE 0 END) / 100.0
            AS DECIMAL(5,2)) AS optimality_score
FROM t
