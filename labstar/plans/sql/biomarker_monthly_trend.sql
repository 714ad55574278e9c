-- Monthly results, mean value and below-optimal share per biomarker.
WITH r AS (SELECT DISTINCT ON (id) * FROM biomarker_results)
SELECT r.biomarker_name, CAST(date_trunc('month', a.report_date) AS DATE) AS month, count(*) AS results,
       avg(CAST(r.value AS DOUBLE)) AS mean_value,
       count(*) FILTER (WHERE r.optimality_status = 'BELOW_OPTIMAL') AS below_optimal,
       count(*) FILTER (WHERE r.optimality_status = 'BELOW_OPTIMAL') / count(*) AS below_share
FROM r JOIN analysis_reports a ON a.id = r.report_id
WHERE a.report_date IS NOT NULL
GROUP BY ALL
