-- Requests per second by path over sliding one-minute windows with a ten-second slide.
WITH r AS (SELECT DISTINCT * FROM request_log),
w AS (
  SELECT path, (floor(epoch_us(ts) / 10000000) * 10 - 10 * k) AS start
  FROM r, (SELECT unnest(range(0, 6)) AS k)
)
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 60) AS window_end, path,
       count(*) AS requests, count(*) / 60.0 AS rate
FROM w GROUP BY start, path
