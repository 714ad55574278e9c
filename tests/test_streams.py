"""Stream forms agree with their batch forms, survive restarts and absorb replays."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from labstar import jobs
from labstar.plans import ingest as ingest_plan
from labstar.plans import telemetry
from labstar.sources.schemas import REQUEST_LOG, SUBMISSIONS
from labstar.sources.tables import read_table
from labstar.streaming import ingest as stream_ingest
from labstar.streaming import requests as stream_requests
from labstar.streaming import sink
from labstar.streaming.keys import FANOUT, covering_runs
from tests.oracle import assert_same_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="labstar-test-")


def test_request_counts_stream_equals_batch(spark, sf001):
    assert_same_rows(jobs.request_counts_stream(spark, sf001).collect(), [tuple(r) for r in jobs.request_counts(spark, sf001).collect()])


def test_latency_histogram_stream_equals_batch(spark, sf001):
    got = jobs.latency_histogram_stream(spark, sf001).collect()
    want = [tuple(r) for r in jobs.latency_histogram(spark, sf001).collect()]
    assert_same_rows(got, want)


def test_ingestion_counters_stream_equals_last_batch_row(spark, sf001):
    got = jobs.ingestion_counters_stream(spark, sf001).collect()
    last = jobs.ingestion_counters(spark, sf001).orderBy(F.col("day").desc()).limit(1).collect()[0]
    assert [tuple(r) for r in got] == [(last["reports_total"], last["red_flag_results_total"])]


def test_ingest_stream_equals_batch(spark, sf001):
    got = jobs.ingest_submissions_stream(spark, sf001).collect()
    want = [tuple(r) for r in jobs.ingest_submissions(spark, sf001).collect()]
    assert_same_rows(got, want)


def _split_log(spark, base: str, parts: int) -> list:
    """The request log cut into ``parts`` frames by arrival order, the way files arrive."""
    log = read_table(spark, base, "request_log")
    ranked = log.withColumn("part", F.ntile(parts).over(Window.orderBy("logged_at", "ts", "path")))
    return [ranked.filter(F.col("part") == i + 1).drop("part") for i in range(parts)]


def test_request_counts_stream_resumes_after_stop(spark, sf0001):
    src, root = _scratch(), _scratch()
    parts = _split_log(spark, sf0001, 3)
    # Replay lines of the first part inside the last one: they must still count once.
    parts[2] = parts[2].unionByName(parts[0].limit(20))
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{src}/part{i}")
    out, checkpoint = f"{root}/out", f"{root}/ck"

    def run():
        stream = spark.readStream.schema(REQUEST_LOG).option("maxFilesPerTrigger", "1").parquet(f"{src}/*")
        sink.run_to_completion(stream_requests.request_counts_stream(stream), checkpoint, sink.batch_writer(out), "complete")

    run()
    first_batches = sink.committed_batches(spark, out)
    parts[2].coalesce(1).write.parquet(f"{src}/part2")
    run()
    assert len(sink.committed_batches(spark, out)) > len(first_batches)
    got = sink.read_last_batch(spark, out).collect()
    want = [tuple(r) for r in telemetry.request_counts(read_table(spark, sf0001, "request_log")).collect()]
    assert_same_rows(got, want)


def test_request_rate_stream_within_lateness_bounds(spark, sf0001):
    src, root = _scratch(), _scratch()
    for i, part in enumerate(_split_log(spark, sf0001, 6)):
        part.coalesce(1).write.parquet(f"{src}/part{i}")
    out, checkpoint = f"{root}/out", f"{root}/ck"
    stream = spark.readStream.schema(REQUEST_LOG).option("maxFilesPerTrigger", "1").parquet(f"{src}/*")
    sink.run_to_completion(stream_requests.request_slots_stream(stream), checkpoint, sink.batch_writer(out), "update")
    windows = telemetry.rate_windows(sink.read_latest_per_key(spark, out, ["slot", "path"]))
    got = {(r["window_start"], r["path"]): r["requests"] for r in windows.collect()}
    log = read_table(spark, sf0001, "request_log")
    on_time = log.filter((F.unix_micros("logged_at") - F.unix_micros("ts")) <= 600 * 1_000_000)
    everything = {(r["window_start"], r["path"]): r["requests"] for r in telemetry.request_rate(log).collect()}
    lower = {(r["window_start"], r["path"]): r["requests"] for r in telemetry.request_rate(on_time).collect()}
    for key, n in lower.items():
        assert lower[key] <= got.get(key, 0) <= everything[key]
    assert set(got) <= set(everything)


def test_stream_ingest_replay_and_late_duplicate(spark, sf0001):
    root = _scratch()
    subs = read_table(spark, sf0001, "submissions")
    handler = stream_ingest.StreamIngest(spark, sf0001, sf0001, root)
    first = subs.limit(25)
    handler(first, 0)
    once = sorted(tuple(r) for r in stream_ingest.stream_receipts(spark, root).collect())
    handler(first, 0)  # the same micro-batch again, as after a failure
    again = sorted(tuple(r) for r in stream_ingest.stream_receipts(spark, root).collect())
    assert once == again
    handler(first, 1)  # the same submissions arriving later add nothing
    assert sorted(tuple(r) for r in stream_ingest.stream_receipts(spark, root).collect()) == once
    ids = [r["report_id"] for r in stream_ingest.stream_receipts(spark, root).collect()]
    assert len(ids) == len(set(ids))


def test_ingest_fails_without_active_rules(spark, sf0001):
    thresholds = read_table(spark, sf0001, "biomarker_thresholds").withColumn("is_active", F.lit(False))
    subs = spark.read.schema(SUBMISSIONS).parquet(f"{sf0001}/submissions.parquet")
    try:
        ingest_plan.plan_ingest(
            subs, thresholds, read_table(spark, sf0001, "red_flag_thresholds"), read_table(spark, sf0001, "patients"),
            read_table(spark, sf0001, "analysis_reports"),
        )
    except ValueError:
        return
    raise AssertionError("ingest without active rules must fail")


def test_ingest_stream_resumes_after_stop(spark, sf001):
    src, root = _scratch(), _scratch()
    subs = read_table(spark, sf001, "submissions")
    ranked = subs.withColumn("part", F.ntile(3).over(Window.orderBy("received_at", "report_id")))
    parts = [ranked.filter(F.col("part") == i + 1).drop("part") for i in range(3)]
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{src}/part{i}")
    out, checkpoint = f"{root}/out", f"{root}/ck"

    def run():
        stream = spark.readStream.schema(SUBMISSIONS).option("maxFilesPerTrigger", "1").parquet(f"{src}/*")
        stream_ingest.run_ingest_stream(spark, stream, sf001, sf001, out, checkpoint)

    run()
    assert len(sink.committed_batches(spark, out)) == 2
    parts[2].coalesce(1).write.parquet(f"{src}/part2")
    run()
    assert len(sink.committed_batches(spark, out)) == 3
    got = stream_ingest.stream_receipts(spark, out).collect()
    want = [tuple(r) for r in jobs.ingest_submissions(spark, sf001).collect()]
    assert_same_rows(got, want)


def test_streamed_latency_quantiles_equal_the_batch_ones(spark, sf0001):
    streamed = {(r["window_start"], r["path"]): tuple(r) for r in jobs.latency_quantile_stream(spark, sf0001).collect()}
    batch = {(r["window_start"], r["path"]): tuple(r) for r in jobs.latency_quantile(spark, sf0001).collect()}
    assert len(batch) > 100
    assert streamed == batch


def test_stored_keys_are_read_from_few_folders(spark, sf0001):
    """Thirty micro-batches: each reads a level number of folders and still knows every earlier report."""
    out = _scratch()
    handler = stream_ingest.StreamIngest(spark, sf0001, sf0001, out)
    reports = spark.range(30).select(F.concat(F.lit("report-"), "id").alias("id"), F.lit("p").alias("patient_id"))
    read = []
    for batch in range(30):
        read.append(len(handler.report_ids.folders(batch)))
        known = handler.report_ids.read(batch)
        assert (known.distinct().count() if known else 0) == batch
        sink.write_batch(reports.where(F.col("id") == f"report-{batch}"), f"{out}/analysis_reports", batch)
        sink.commit(spark, out, batch)
    assert max(read) <= 2 * (FANOUT - 1) and read[-1] == 3 + 5
    assert covering_runs(FANOUT**3 + 1) == [(0, FANOUT**3), (FANOUT**3, 1)]
