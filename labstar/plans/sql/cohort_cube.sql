-- Reports, mean score and red-flag share for every mix of cohort attributes.
WITH r AS (
  SELECT CASE WHEN p.age IS NULL THEN 'unknown'
              ELSE CAST(p.age - ((p.age % 10) + 10) % 10 AS VARCHAR) || '-' || CAST(p.age - ((p.age % 10) + 10) % 10 + 9 AS VARCHAR) END AS age_band,
         p.sex, p.segment, a.lab_name, year(a.report_date) || '-Q' || quarter(a.report_date) AS quarter, a.optimality_score, a.has_red_flags
  FROM analysis_reports a JOIN patients p ON p.id = a.patient_id
)
SELECT concat_ws(',', CASE WHEN grouping(age_band) = 0 THEN 'age_band' END, CASE WHEN grouping(sex) = 0 THEN 'sex' END,
                 CASE WHEN grouping(segment) = 0 THEN 'segment' END, CASE WHEN grouping(lab_name) = 0 THEN 'lab_name' END,
                 CASE WHEN grouping(quarter) = 0 THEN 'quarter' END) AS grouped_by,
       age_band, sex, segment, lab_name, quarter, count(*) AS reports, avg(CAST(optimality_score AS DOUBLE)) AS mean_score,
       count(*) FILTER (WHERE has_red_flags) / count(*) AS red_flag_share
FROM r GROUP BY CUBE (age_band, sex, segment, lab_name, quarter)
