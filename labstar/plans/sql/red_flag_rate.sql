-- Share of reports flagged; NULL counts as unflagged, empty gives 0.
SELECT coalesce(avg(CASE WHEN has_red_flags THEN 1.0 ELSE 0.0 END), 0.0) AS red_flag_rate FROM analysis_reports
