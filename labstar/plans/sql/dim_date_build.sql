-- Sparse date dimension with ISO week and calendar year.
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       d AS full_date,
       CAST(year(d) AS SMALLINT) AS year,
       CAST(quarter(d) AS SMALLINT) AS quarter,
       CAST(month(d) AS SMALLINT) AS month,
       monthname(d) AS month_name,
       CAST(weekofyear(d) AS SMALLINT) AS week,
       CAST(day(d) AS SMALLINT) AS day_of_month,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT report_date AS d FROM analysis_reports WHERE report_date IS NOT NULL)
