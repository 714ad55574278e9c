-- Reports, mean score and red-flag share per patient cohort.
SELECT CASE WHEN p.age IS NULL THEN 'unknown'
            ELSE CAST(p.age - ((p.age % 10) + 10) % 10 AS VARCHAR) || '-' || CAST(p.age - ((p.age % 10) + 10) % 10 + 9 AS VARCHAR) END AS age_band,
       p.sex, p.segment, count(*) AS reports,
       avg(CAST(a.optimality_score AS DOUBLE)) AS mean_score,
       count(*) FILTER (WHERE a.has_red_flags) / count(*) AS red_flag_share
FROM analysis_reports a JOIN patients p ON p.id = a.patient_id
GROUP BY ALL
