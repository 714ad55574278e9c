-- Operational gauges.
SELECT (SELECT count(*) FROM patients) AS patients,
       (SELECT count(*) FROM analysis_reports) AS analyses,
       (SELECT count(DISTINCT id) FROM biomarker_results) AS biomarker_results,
       (SELECT count(*) FROM analysis_reports WHERE has_red_flags) AS analyses_with_red_flags
