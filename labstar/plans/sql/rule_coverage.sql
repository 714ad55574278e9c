-- Per stored biomarker name: results and whether rules and safety bounds exist.
WITH r AS (SELECT DISTINCT ON (id) * FROM biomarker_results)
SELECT biomarker_name, count(*) AS results,
       biomarker_name IN (SELECT name FROM biomarker_thresholds) AS has_rule,
       biomarker_name IN (SELECT name FROM biomarker_thresholds WHERE is_active) AS active_rule,
       biomarker_name IN (SELECT biomarker_name FROM red_flag_thresholds) AS has_red_flag_row
FROM r GROUP BY biomarker_name
