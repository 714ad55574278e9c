-- Cumulative latency histogram per path with the standard bounds.
WITH r AS (SELECT DISTINCT * FROM request_log),
t AS (SELECT * FROM r WHERE duration_s IS NOT NULL),
b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'inf'::DOUBLE]) AS le),
s AS (SELECT path, sum(duration_s) AS sum_s, count(*) AS count FROM t GROUP BY 1)
SELECT s.path, b.le, (SELECT count(*) FROM t WHERE t.path = s.path AND t.duration_s <= b.le) AS cumulative_count, s.sum_s, s.count
FROM s, b
