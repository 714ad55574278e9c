-- Restart-corrected request rate by path from scraped counters over sliding one-minute windows.
WITH s AS (
  SELECT list_sort(map_entries(labels)) AS series, labels['path'] AS path, ts, value
  FROM metric_samples WHERE metric = 'http_requests_total' AND value IS NOT NULL AND NOT isnan(value)
), w AS (
  SELECT series, path, ts, value, (floor(epoch_us(ts) / 10000000) * 10 - 10 * k) AS start
  FROM s, (SELECT unnest(range(0, 6)) AS k)
), p AS (
  SELECT *, lag(value) OVER (PARTITION BY series, start ORDER BY ts, value) AS prev FROM w
), per AS (
  SELECT start, series, any_value(path) AS path, count(*) AS n,
         sum(CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END) AS increase,
         (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS span
  FROM p GROUP BY start, series
)
SELECT to_timestamp(start) AS window_start, path, count(*) AS series, sum(increase) AS increase,
       sum(increase / span) AS rate
FROM per WHERE n >= 2 GROUP BY start, path
