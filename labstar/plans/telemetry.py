"""Operational metrics from the raw request log and from scraped metric samples.

Request-log queries count rows identical in all columns once. Sliding
windows are computed by aggregating to the slide first (one row per slot and
path) and only then fanning each slot out to the windows that contain it, so
the fan-out multiplies a small aggregate rather than the raw log. Histogram
buckets are conditional counts in one aggregate pass. Quantiles from buckets
are interpolated with array expressions; raw-duration quantiles use
mergeable percentile sketches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labstar.functions.classify import is_true
from labstar.functions.numeric import ratio
from labstar.operators.rows import distinct_rows, once_per_id, series_key
from labstar.operators.sequences import consecutive_pairs, reset_corrected_increase

INF = float("inf")

# Default latency histogram bucket upper bounds in seconds of the standard
# Prometheus client libraries, ending with +Inf.
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, INF]


def _micros_slot(ts: Column, seconds: int) -> Column:
    """Start of the fixed slot of ``seconds`` containing ts, in whole seconds since the epoch."""
    return (F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)) * F.lit(seconds)).cast("long")


def _fan_out(slot_seconds: Column, slide: int, size: int) -> Column:
    """Starts of all windows [start, start + size) with start a multiple of slide that hold the slot."""
    return F.explode(F.sequence(slot_seconds - F.lit(size - slide), slot_seconds, F.lit(slide)))


def clean_log(log: DataFrame) -> DataFrame:
    return distinct_rows(log)


def request_counts(log: DataFrame) -> DataFrame:
    """Requests by (method, path, status); paths are not normalised."""
    return clean_log(log).groupBy("method", "path", "status").agg(F.count(F.lit(1)).alias("requests"))


def bucket_counts(duration: Column, bounds: list[float]) -> list[Column]:
    return [F.count_if(duration <= F.lit(b)).alias(f"c{i}") for i, b in enumerate(bounds)]


def latency_histogram(log: DataFrame, bounds: list[float] = LATENCY_BOUNDS) -> DataFrame:
    """Cumulative latency histogram per path (one row per bound) with sum and count."""
    timed = clean_log(log).filter(F.col("duration_s").isNotNull())
    agg = timed.groupBy("path").agg(
        *bucket_counts(F.col("duration_s"), bounds),
        F.sum("duration_s").alias("sum_s"),
        F.count(F.lit(1)).alias("count"),
    )
    buckets = F.arrays_zip(
        F.array(*[F.lit(b) for b in bounds]).alias("le"),
        F.array(*[F.col(f"c{i}") for i in range(len(bounds))]).alias("cumulative_count"),
    )
    return agg.select("path", F.inline(buckets), "sum_s", "count").select(
        "path", "le", "cumulative_count", "sum_s", "count"
    )


def rate_windows(slots: DataFrame, size_seconds: int = 60, slide_seconds: int = 10) -> DataFrame:
    """Request rates over sliding windows from the requests of each slot (slot, path, n)."""
    windows = slots.select(_fan_out(F.col("slot"), slide_seconds, size_seconds).alias("start"), "path", "n")
    counts = windows.groupBy("start", "path").agg(F.sum("n").alias("requests"))
    return counts.select(
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + size_seconds).alias("window_end"),
        "path",
        F.col("requests").cast("bigint").alias("requests"),
        (F.col("requests") / F.lit(float(size_seconds))).alias("rate"),
    )


def request_rate(log: DataFrame, size_seconds: int = 60, slide_seconds: int = 10) -> DataFrame:
    """Requests per second by path over sliding windows [start, start + size), start a multiple of slide."""
    slots = clean_log(log).groupBy(_micros_slot(F.col("ts"), slide_seconds).alias("slot"), "path").agg(F.count(F.lit(1)).alias("n"))
    return rate_windows(slots, size_seconds, slide_seconds)


def interpolated_quantile(bounds: Column, cumulative: Column, q: float) -> Column:
    """Quantile from cumulative bucket counts, as the dashboard computes it.

    rank = q x total; the first bound whose count reaches the rank is taken;
    +Inf answers the largest finite bound; otherwise the value is interpolated
    linearly from the previous bound (0 and count 0 before the first). An
    empty histogram gives NULL.
    """
    total = F.get(cumulative, F.size(cumulative) - 1)
    rank = total * F.lit(q)
    idx = F.array_position(F.transform(cumulative, lambda c: c >= rank), True).cast("int")
    b = F.get(bounds, idx - 1).cast("double")
    c = F.get(cumulative, idx - 1).cast("double")
    pb = F.when(idx > 1, F.get(bounds, idx - 2)).otherwise(F.lit(0.0)).cast("double")
    pc = F.when(idx > 1, F.get(cumulative, idx - 2)).otherwise(F.lit(0.0)).cast("double")
    largest_finite = F.array_max(F.filter(bounds, lambda x: x != F.lit(INF)))
    return (
        F.when((total.isNull()) | (total <= 0) | (idx < 1), F.lit(None).cast("double"))
        .when(b == F.lit(INF), largest_finite.cast("double"))
        .otherwise(pb + F.try_divide((b - pb) * (rank - pc), c - pc))
    )


def quantile_windows(
    slots: DataFrame, q: float = 0.95, size_seconds: int = 300, slide_seconds: int = 60, bounds: list[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Interpolated latency quantiles over sliding windows from the bucket counts of each slot (slot, path, c0, c1, ...)."""
    counts = [f"c{i}" for i in range(len(bounds))]
    windows = slots.select(_fan_out(F.col("slot"), slide_seconds, size_seconds).alias("start"), "path", *counts)
    summed = windows.groupBy("start", "path").agg(*[F.sum(c).alias(c) for c in counts])
    return summed.select(
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + size_seconds).alias("window_end"),
        "path",
        F.col(counts[-1]).cast("bigint").alias("requests"),
        interpolated_quantile(F.array(*[F.lit(b) for b in bounds]), F.array(*counts), q).alias(f"p{int(round(q * 100))}_s"),
    )


def latency_quantile(
    log: DataFrame, q: float = 0.95, size_seconds: int = 300, slide_seconds: int = 60, bounds: list[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Per-path bucket-interpolated latency quantile over sliding windows."""
    timed = clean_log(log).filter(F.col("duration_s").isNotNull())
    slots = timed.groupBy(_micros_slot(F.col("ts"), slide_seconds).alias("slot"), "path").agg(*bucket_counts(F.col("duration_s"), bounds))
    return quantile_windows(slots, q, size_seconds, slide_seconds, bounds)


def error_rate_by_path(log: DataFrame) -> DataFrame:
    """Hourly share of server errors (status 500 and above) per path."""
    return (
        clean_log(log)
        .groupBy(F.date_trunc("hour", F.col("ts")).alias("hour"), "path")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("errors"))
        .withColumn("error_rate", ratio(F.col("errors"), F.col("requests")))
    )


def approx_latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile latency per path from raw durations (sketch, rank error <= 1/accuracy)."""
    timed = clean_log(log).filter(F.col("duration_s").isNotNull())
    agg = timed.groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("duration_s", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return agg.select("path", "requests", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50_s", "p95_s", "p99_s"])])


def late_log_arrivals(log: DataFrame, allowance_seconds: int = 600) -> DataFrame:
    """Per UTC day of ts: rows, rows arriving more than the allowance late, largest delay."""
    delay = (F.unix_micros("logged_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (
        clean_log(log)
        .withColumn("delay", delay)
        .groupBy(F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > allowance_seconds).alias("late"),
            F.max("delay").alias("max_delay_s"),
        )
    )


# --- scraped metric samples --------------------------------------------------


def valid_samples(samples: DataFrame, metric: str | list[str]) -> DataFrame:
    metrics = [metric] if isinstance(metric, str) else metric
    return samples.filter(F.col("metric").isin(*metrics) & F.col("value").isNotNull() & ~F.isnan("value"))


def _counter_slots(samples: DataFrame, size_seconds: int, slide_seconds: int, label_keys: list[str]) -> DataFrame:
    """Each counter series summed up per time slot, within chunks of whole windows.

    A slot has its samples, first and last time, the restart-corrected increase between
    its own samples, and the step into it from the slot `since`, the last one before it with
    samples. Series are cut into chunks of time, so that a long one is not sorted in one task; only
    samples next to a border go into two chunks. The requested label values ride along as
    grouping keys (a series fixes them), so the aggregates stay hash-based.
    """
    labels = [F.col("labels")[k].alias(k) for k in label_keys]
    slot = _micros_slot(F.col("ts"), slide_seconds)
    keyed = samples.select(series_key().alias("series"), *labels, "ts", "value", slot.alias("slot"))
    chunks = F.sequence(_chunk(F.col("slot") - (size_seconds - slide_seconds)), _chunk(F.col("slot")))
    order = Window.partitionBy("series", "chunk").orderBy("ts", "value")
    stepped = keyed.withColumn("chunk", F.explode(chunks)).withColumn("prev", F.lag(F.struct("slot", "value")).over(order))
    step, same = reset_corrected_increase(F.col("prev.value"), F.col("value")), F.col("prev.slot") == F.col("slot")
    return stepped.groupBy("series", "chunk", "slot", *label_keys).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(F.when(same, step).otherwise(0.0)).alias("inner"),
        F.max(F.when(~same, F.col("prev.slot"))).alias("since"),
        F.sum(F.when(~same, step)).alias("entry"),
    )


# Longer than every window, so that few samples lie next to a border.
CHUNK_SECONDS = 3600


def _chunk(slot: Column) -> Column:
    return F.floor(slot / F.lit(CHUNK_SECONDS)).cast("long")


def _windowed_increases(samples: DataFrame, size_seconds: int, slide_seconds: int, label_keys: list[str]) -> DataFrame:
    """Per (window start, series): reset-corrected increase, first and last sample time, sample count.

    Raw samples are read and sorted once; only their slots are copied into windows. A step between
    slots belongs to the windows that hold both of them. The windows of a chunk are formed
    where its slots are, without another shuffle.
    """
    slots = _counter_slots(samples, size_seconds, slide_seconds, label_keys)
    windows = slots.withColumn("start", _fan_out(F.col("slot"), slide_seconds, size_seconds)).where(_chunk(F.col("start")) == F.col("chunk"))
    entry = F.when(F.col("since") >= F.col("start"), F.col("entry")).otherwise(0.0)
    return windows.groupBy("series", "chunk", "start", *label_keys).agg(
        F.sum("samples").alias("samples"),
        F.sum(F.col("inner") + entry).alias("increase"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ).filter(F.col("samples") >= 2)


def counter_rate(
    samples: DataFrame, metric: str = "http_requests_total", by: str = "path", size_seconds: int = 60, slide_seconds: int = 10
) -> DataFrame:
    """Per-second rate by label from counters: each series is corrected for restarts, then summed.

    A series needs two samples in the window; its rate is increase / (last - first), with no
    extrapolation to the window edges.
    """
    per_series = _windowed_increases(valid_samples(samples, metric), size_seconds, slide_seconds, [by])
    span = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)
    return (
        per_series.withColumn("rate", F.try_divide(F.col("increase"), span))
        .groupBy(F.timestamp_seconds("start").alias("window_start"), F.col(by))
        .agg(F.count(F.lit(1)).alias("series"), F.sum("increase").alias("increase"), F.sum("rate").alias("rate"))
    )


def _le_value(le: Column) -> Column:
    return F.when(F.lower(le).isin("+inf", "inf"), F.lit(INF)).otherwise(le.try_cast("double"))


def scraped_latency_quantile(
    samples: DataFrame,
    q: float = 0.95,
    metric: str = "http_request_duration_seconds_bucket",
    size_seconds: int = 300,
    slide_seconds: int = 60,
) -> DataFrame:
    """The dashboard's latency quantile from scraped bucket counters.

    Restart-corrected increases per window and series are summed per (path,
    le) over instances, then interpolated across the le bounds of the window.
    The per-window bucket list is bounded by the number of configured bounds.
    """
    per_series = _windowed_increases(valid_samples(samples, metric), size_seconds, slide_seconds, ["path", "le"])
    per_le = per_series.groupBy("start", "path", _le_value(F.col("le")).alias("le")).agg(
        F.sum("increase").alias("c")
    ).filter(F.col("le").isNotNull())
    hist = per_le.groupBy("start", "path").agg(F.array_sort(F.collect_list(F.struct("le", "c"))).alias("h"))
    bounds = F.transform("h", lambda x: x["le"])
    counts = F.transform("h", lambda x: x["c"])
    has_inf = F.get(bounds, F.size(bounds) - 1) == F.lit(INF)
    observations = F.when(has_inf, F.get(counts, F.size(counts) - 1))
    return hist.select(
        F.timestamp_seconds("start").alias("window_start"),
        "path",
        observations.cast("double").alias("observations"),
        F.when(has_inf & (observations > 0), interpolated_quantile(bounds, counts, q)).alias(f"p{int(round(q * 100))}_s"),
    )


GAUGES = ["oltp_analyses_total", "redflag_rate", "up"]


def latest_gauge(samples: DataFrame, start: dt.datetime, end: dt.datetime, gauges: list[str] = GAUGES) -> DataFrame:
    """Last non-NULL, non-NaN value of each gauge series in [start, end); ties go to the greater value."""
    ranged = valid_samples(samples, gauges).filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    last = ranged.groupBy("metric", series_key().alias("series")).agg(
        F.max(F.struct("ts", "value")).alias("last"), F.first("labels").alias("labels")
    )
    return last.select(
        "metric",
        F.col("labels")["instance"].alias("instance"),
        F.col("labels")["job"].alias("job"),
        F.col("last.ts").alias("ts"),
        F.col("last.value").alias("value"),
    )


def colour_step(metric: Column, value: Column) -> Column:
    """The dashboard's colour step of a red-flag rate or of an availability; NULL for a missing value."""
    rate = F.when(value >= 0.6, "red").when(value >= 0.3, "orange").otherwise("green")
    up = F.when(value == 0, "down").when(value == 1, "up")
    return F.when(value.isNotNull() & ~F.isnan(value), F.when(metric == "redflag_rate", rate).otherwise(up))


WATCHED = ["redflag_rate", "up"]


def threshold_status(samples: DataFrame) -> DataFrame:
    """Dashboard colour step of each red-flag-rate and availability sample."""
    rows = distinct_rows(samples.filter(F.col("metric").isin(*WATCHED)))
    status = colour_step(F.col("metric"), F.col("value"))
    return rows.select("metric", F.col("labels")["instance"].alias("instance"), "ts", "value", status.alias("status"))


def alert_episodes(samples: DataFrame) -> DataFrame:
    """Each spell of consecutive samples of one series with the same alert status.

    Samples are first joined into stretches within chunks of time, so that no long series is sorted
    in one task; only stretches meet across chunks. An episode ends with the series' next sample.
    """
    labels = [F.col("labels")[k].alias(k) for k in ("instance", "job")]
    series = ["metric", "series", "instance", "job"]
    values = valid_samples(samples, WATCHED).groupBy("metric", series_key().alias("series"), *labels, "ts").agg(F.max("value").alias("value"))
    judged = values.select(*series, "ts", colour_step(F.col("metric"), F.col("value")).alias("status"), F.lit(1).alias("samples"))

    def joined(rows: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("ts")
        changed = F.when(F.row_number().over(order) == 1, 0).otherwise((~F.lag("status").over(order).eqNullSafe(F.col("status"))).cast("int"))
        runs = rows.withColumn("changed", changed).withColumn("run", F.sum("changed").over(order))
        return runs.groupBy(*keys, "run", "status").agg(F.min("ts").alias("ts"), F.sum("samples").alias("samples"))

    stretches = joined(judged.withColumn("chunk", _chunk(F.unix_seconds("ts"))), [*series, "chunk"])
    spells = joined(stretches.drop("chunk", "run"), series)
    spells = spells.withColumn("ended_at", F.lead("ts").over(Window.partitionBy(*series).orderBy("ts")))
    return spells.where(F.col("status").isin("orange", "red", "down")).select(
        "metric", "instance", "job", "status", F.col("ts").alias("started_at"), "ended_at", "samples"
    )


def instance_restarts(samples: DataFrame, metric: str = "ingestions_total", chunk_seconds: int = 3600) -> DataFrame:
    """Restarts per instance: consecutive samples (by ts) of its counter where the value drops."""
    rows = valid_samples(samples, metric).select(F.col("labels")["instance"].alias("instance"), "ts", "value")
    summary = rows.groupBy("instance").agg(
        F.count(F.lit(1)).alias("samples"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    drops = (
        consecutive_pairs(rows, ["instance"], chunk_seconds=chunk_seconds)
        .groupBy("instance")
        .agg(F.count_if(F.col("value") < F.col("prev_value")).alias("restarts"))
    )
    return summary.join(drops, "instance", "left").select(
        "instance", "samples", F.coalesce(F.col("restarts"), F.lit(0)).cast("bigint").alias("restarts"), "first_ts", "last_ts"
    )


# --- volume counters derived from stored rows --------------------------------


def _day_grid(days: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest day present (one row per day)."""
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    return span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))


def _running(daily: DataFrame, columns: list[str]) -> DataFrame:
    """Cumulative sums over the day grid. The grid has one row per calendar day,
    so this ordered window is bounded by the date span, not by the data."""
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(upto).cast("bigint").alias(c) for c in columns])


def ingestion_counters(reports: DataFrame, results: DataFrame) -> DataFrame:
    """Running totals at each UTC day of reports ingested and red-flagged results."""
    r = reports.groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("reports_total"))
    f = (
        once_per_id(results.select("id", "is_red_flag", "created_at"))
        .filter(is_true(F.col("is_red_flag")))
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("red_flag_results_total"))
    )
    grid = _day_grid(r.select("day").unionByName(f.select("day")))
    daily = grid.join(r, "day", "left").join(f, "day", "left")
    return _running(daily, ["reports_total", "red_flag_results_total"])


def volume_over_time(reports: DataFrame, results: DataFrame) -> DataFrame:
    """Cumulative report and result counts at each day end, as metric samples."""
    r = reports.groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("analyses_total"))
    m = (
        once_per_id(results.select("id", "created_at"))
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("biomarker_results_total"))
    )
    grid = _day_grid(r.select("day").unionByName(m.select("day")))
    running = _running(grid.join(r, "day", "left").join(m, "day", "left"), ["analyses_total", "biomarker_results_total"])
    ts = F.to_timestamp(F.date_add("day", 1))
    return running.select(
        F.inline(
            F.array(
                F.struct(F.lit("analyses_total").alias("metric"), ts.alias("ts"), F.col("analyses_total").alias("value")),
                F.struct(F.lit("biomarker_results_total").alias("metric"), ts.alias("ts"), F.col("biomarker_results_total").alias("value")),
            )
        )
    )
