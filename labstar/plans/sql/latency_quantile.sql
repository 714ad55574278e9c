-- p95 latency per path over sliding five-minute windows, interpolated from cumulative buckets.
WITH r AS (SELECT DISTINCT * FROM request_log WHERE duration_s IS NOT NULL),
w AS (
  SELECT path, duration_s, (floor(epoch_us(ts) / 60000000) * 60 - 60 * k) AS start
  FROM r, (SELECT unnest(range(0, 5)) AS k)
),
h AS (
  SELECT start, path,
         [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'inf'::DOUBLE] AS b,
         list(duration_s) AS d, count(*) AS n
  FROM w GROUP BY start, path
),
c AS (
  SELECT start, path, b, n, list_transform(b, lambda x: len(list_filter(d, lambda y: y <= x))) AS cum FROM h
),
i AS (
  SELECT *, 0.95 * n AS rank, list_position(list_transform(cum, lambda x: x >= 0.95 * n), true) AS idx FROM c
)
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 300) AS window_end, path, n AS requests,
       CASE WHEN b[idx] = 'inf'::DOUBLE THEN 10.0
            ELSE (CASE WHEN idx > 1 THEN b[idx - 1] ELSE 0.0 END)
                 + (b[idx] - (CASE WHEN idx > 1 THEN b[idx - 1] ELSE 0.0 END))
                 * (rank - (CASE WHEN idx > 1 THEN cum[idx - 1] ELSE 0 END))
                 / (cum[idx] - (CASE WHEN idx > 1 THEN cum[idx - 1] ELSE 0 END)) END AS p95_s
FROM i
