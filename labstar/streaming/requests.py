"""Request-log metrics on the log read as a stream.

Totals (counts, histogram) never drop late rows, so their de-duplication
state keeps every distinct row; a state-store provider such as RocksDB keeps
that off the heap. Windowed rates and quantiles carry a watermark on the
request time: state older than the lateness allowance is dropped, and rows
later than that may be ignored. They store totals per time slot, each request
in one slot only; sliding windows are formed when the slots are read. They run in
update mode, so a slot is refreshed while it is open and final once the watermark
passes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labstar.plans.telemetry import LATENCY_BOUNDS, bucket_counts

LATENESS = "10 minutes"


def request_counts_stream(log: DataFrame) -> DataFrame:
    """Running totals by (method, path, status) of distinct rows (complete or update mode)."""
    return log.dropDuplicates().groupBy("method", "path", "status").agg(F.count(F.lit(1)).alias("requests"))


def latency_histogram_stream(log: DataFrame, bounds: list[float] = LATENCY_BOUNDS) -> DataFrame:
    """Per-path bucket counts, sum and count of distinct timed rows; see ``explode_histogram``."""
    timed = log.dropDuplicates().filter(F.col("duration_s").isNotNull())
    d = F.col("duration_s")
    return timed.groupBy("path").agg(
        *bucket_counts(d, bounds),
        F.sum(d).alias("sum_s"),
        F.count(F.lit(1)).alias("count"),
    )


def explode_histogram(per_path: DataFrame, bounds: list[float] = LATENCY_BOUNDS) -> DataFrame:
    """One row per path and bound from the per-path aggregate."""
    buckets = F.arrays_zip(
        F.array(*[F.lit(b) for b in bounds]).alias("le"),
        F.array(*[F.col(f"c{i}") for i in range(len(bounds))]).alias("cumulative_count"),
    )
    return per_path.select("path", F.inline(buckets), "sum_s", "count").select("path", "le", "cumulative_count", "sum_s", "count")


def _slots(rows: DataFrame, seconds: int, *totals: Column) -> DataFrame:
    """Totals per path and time slot; `slot` is its start in seconds since the epoch."""
    per_slot = rows.groupBy(F.window("ts", f"{seconds} seconds").alias("w"), "path").agg(*totals)
    return per_slot.withColumn("slot", F.unix_seconds("w.start")).drop("w")


def request_slots_stream(log: DataFrame, lateness: str = LATENESS, seconds: int = 10) -> DataFrame:
    """Requests n per path and slot, to be read as sliding windows by ``telemetry.rate_windows``."""
    rows = log.withWatermark("ts", lateness).dropDuplicates()
    return _slots(rows, seconds, F.count(F.lit(1)).alias("n"))


def latency_slots_stream(
    log: DataFrame, lateness: str = LATENESS, seconds: int = 60, bounds: list[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Latency bucket counts per path and slot, to be read as sliding windows by ``telemetry.quantile_windows``."""
    rows = log.withWatermark("ts", lateness).dropDuplicates().filter(F.col("duration_s").isNotNull())
    return _slots(rows, seconds, *bucket_counts(F.col("duration_s"), bounds))
