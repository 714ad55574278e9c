-- Last value of each gauge series in the first week of June 2026.
WITH s AS (
  SELECT metric, list_sort(map_entries(labels)) AS series, labels['instance'] AS instance, labels['job'] AS job, ts, value
  FROM metric_samples
  WHERE metric IN ('oltp_analyses_total', 'redflag_rate', 'up') AND value IS NOT NULL AND NOT isnan(value)
    AND ts >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-06-08 00:00:00+00'
)
SELECT metric, instance, job, ts, value FROM s
QUALIFY row_number() OVER (PARTITION BY metric, series ORDER BY ts DESC, value DESC) = 1
