-- Per-lab report statistics.
SELECT lab_name, count(*) AS reports,
       avg(CAST(optimality_score AS DOUBLE)) AS mean_score,
       count(*) FILTER (WHERE has_red_flags) / count(*) AS red_flag_share,
       avg(CAST(extraction_confidence AS DOUBLE)) AS mean_confidence
FROM analysis_reports GROUP BY lab_name
