-- Rules and recommendations that go and stay when inactive rules are deleted.
SELECT 'biomarker_thresholds' AS table_name, count(*) FILTER (WHERE is_active = false) AS deleted,
       count(*) FILTER (WHERE is_active IS DISTINCT FROM false) AS remaining
FROM biomarker_thresholds
UNION ALL
SELECT 'recommendations', count(*) FILTER (WHERE gone), count(*) FILTER (WHERE NOT gone)
FROM (SELECT EXISTS (SELECT 1 FROM biomarker_thresholds t WHERE t.id = c.biomarker_id AND t.is_active = false) AS gone FROM recommendations c)
