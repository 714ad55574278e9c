"""Run folders published atomically with a marker file.

Parquet writes are per table, so a multi-table load (a warehouse refresh, a
rule-catalogue merge, a cascade delete) writes every table of one run into its
own fresh folder and writes the ``_PUBLISHED`` marker last. Readers only look
at marked runs, so they never see a half-written or mixed state. Paths go
through the Hadoop FileSystem API, so the same code works on HDFS or object
stores.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def new_run(base: str) -> str:
    """Name of a new run folder; names sort by creation time."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base.rstrip('/')}/run-{stamp}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def write_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish(spark: SparkSession, run: str, manifest: dict | None = None) -> None:
    """Mark a run complete; call only after every table of the run is written."""
    write_file(spark, f"{run}/{MARKER}", json.dumps(manifest or {}, sort_keys=True, default=str))


def is_published(spark: SparkSession, run: str) -> bool:
    return exists(spark, f"{run}/{MARKER}")


def published_runs(spark: SparkSession, base: str) -> list[str]:
    """All published runs under ``base``, newest first; unfinished runs are skipped."""
    if not exists(spark, base):
        return []
    fs, hpath = _fs(spark, base)
    names = sorted(
        (status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()),
        reverse=True,
    )
    runs = (f"{base.rstrip('/')}/{name}" for name in names if name.startswith("run-"))
    return [run for run in runs if is_published(spark, run)]


def latest_run(spark: SparkSession, base: str) -> str | None:
    """The newest published run under ``base``."""
    return next(iter(published_runs(spark, base)), None)


def write_tables(run: str, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> None:
    partition_by = partition_by or {}
    for name, frame in tables.items():
        writer = frame.write.mode("errorifexists")
        if partition_by.get(name):
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{run}/{name}")


def read_run_table(spark: SparkSession, run: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{run}/{name}")
