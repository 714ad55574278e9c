-- Spells of consecutive samples of one series with the same alert status.
WITH s AS (
  SELECT metric, list_sort(map_entries(labels)) AS series, any_value(labels['instance']) AS instance, any_value(labels['job']) AS job, ts, max(value) AS value
  FROM metric_samples WHERE metric IN ('redflag_rate', 'up') AND value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 5
), judged AS (
  SELECT *, CASE WHEN metric = 'redflag_rate' THEN CASE WHEN value >= 0.6 THEN 'red' WHEN value >= 0.3 THEN 'orange' ELSE 'green' END
                 WHEN value = 0 THEN 'down' WHEN value = 1 THEN 'up' END AS status,
         lead(ts) OVER (PARTITION BY metric, series ORDER BY ts) AS next_ts
  FROM s
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY metric, series ORDER BY ts)
          - row_number() OVER (PARTITION BY metric, series, status ORDER BY ts) AS spell
  FROM judged
)
SELECT metric, instance, job, status, min(ts) AS started_at,
       CASE WHEN count(next_ts) = count(*) THEN max(next_ts) END AS ended_at, count(*) AS samples
FROM numbered WHERE status IN ('orange', 'red', 'down')
GROUP BY metric, series, instance, job, status, spell
