-- Dashboard colour step of red-flag-rate and availability samples.
WITH s AS (SELECT DISTINCT * FROM metric_samples WHERE metric IN ('redflag_rate', 'up'))
SELECT metric, labels['instance'] AS instance, ts, value,
       CASE WHEN value IS NULL OR isnan(value) THEN NULL
            WHEN metric = 'redflag_rate' THEN CASE WHEN value >= 0.6 THEN 'red' WHEN value >= 0.3 THEN 'orange' ELSE 'green' END
            WHEN value = 0 THEN 'down' WHEN value = 1 THEN 'up' END AS status
FROM s
