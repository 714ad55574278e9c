-- Restarts per instance from drops of its ingestion counter.
WITH s AS (
  SELECT labels['instance'] AS instance, ts, value,
         lag(value) OVER (PARTITION BY labels['instance'] ORDER BY ts, value) AS prev
  FROM metric_samples WHERE metric = 'ingestions_total' AND value IS NOT NULL AND NOT isnan(value)
)
SELECT instance, count(*) AS samples, count(*) FILTER (WHERE value < prev) AS restarts, min(ts) AS first_ts, max(ts) AS last_ts
FROM s GROUP BY instance
