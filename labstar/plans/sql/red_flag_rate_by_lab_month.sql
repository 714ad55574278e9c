-- Red-flag share per lab and report month.
SELECT lab_name, CAST(date_trunc('month', report_date) AS DATE) AS month, count(*) AS reports,
       count(*) FILTER (WHERE has_red_flags) AS flagged,
       count(*) FILTER (WHERE has_red_flags) / count(*) AS red_flag_rate
FROM analysis_reports WHERE report_date IS NOT NULL GROUP BY ALL
