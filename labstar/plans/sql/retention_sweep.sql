-- Objects split by the one-day expiry rule at 2026-06-08 00:00 UTC.
SELECT DISTINCT ON (object_id) object_id, created_at, size_bytes,
       created_at + INTERVAL 1 DAY <= TIMESTAMPTZ '2026-06-08 00:00:00+00' AS expired
FROM object_manifest
