"""An idempotent, batch-keyed sink for streaming results.

``foreachBatch`` is at-least-once: after a failure a micro-batch can run
again. Each micro-batch therefore writes to its own folder named by batch id
(overwritten on a replay) and then writes a commit marker; readers use only
committed batches. For keyed results (update or complete output mode) the
reader keeps, per key, the row of the newest committed batch, which is the
current value of that key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labstar.sources import store

COMMITS = "_commits"


def batch_dir(out: str, batch_id: int) -> str:
    return f"{out}/batch={batch_id:012d}"


def commit(spark: SparkSession, out: str, batch_id: int) -> None:
    store.write_file(spark, f"{out}/{COMMITS}/{batch_id:012d}", "")


def is_committed(spark: SparkSession, out: str, batch_id: int) -> bool:
    return store.exists(spark, f"{out}/{COMMITS}/{batch_id:012d}")


def committed_batches(spark: SparkSession, out: str) -> list[int]:
    path = f"{out}/{COMMITS}"
    if not store.exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(hpath) if s.getPath().getName().isdigit())


def write_batch(frame: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder (replays overwrite) and commit it."""
    frame.write.mode("overwrite").parquet(batch_dir(out, batch_id))
    commit(frame.sparkSession, out, batch_id)


def batch_writer(out: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, out, batch_id)

    return handle


def read_committed(spark: SparkSession, out: str, name: str | None = None, before: int | None = None) -> DataFrame | None:
    """Rows of committed batches (optionally only those before a batch id), with a ``batch`` column.

    ``name`` selects one table of a multi-table batch written under ``out/name``.
    """
    ids = [b for b in committed_batches(spark, out) if before is None or b < before]
    if not ids:
        return None
    root = f"{out}/{name}" if name else out
    paths = [batch_dir(root, b) for b in ids]
    return spark.read.option("basePath", root).parquet(*paths)


def read_latest_per_key(spark: SparkSession, out: str, keys: list[str]) -> DataFrame | None:
    """Current value of every key: its row from the newest committed batch."""
    rows = read_committed(spark, out)
    if rows is None:
        return None
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return rows.withColumn("__n", F.row_number().over(newest)).filter("__n = 1").drop("__n", "batch")


def run_to_completion(query_df: DataFrame, checkpoint: str, handler, output_mode: str, query_name: str | None = None):
    """Process everything available now through ``handler`` and stop; resumable from ``checkpoint``."""
    writer = (
        query_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    q = writer.start()
    q.awaitTermination()
    return q


def read_last_batch(spark: SparkSession, out: str) -> DataFrame | None:
    """Rows of the newest committed batch (the whole result of a complete-mode query)."""
    ids = committed_batches(spark, out)
    if not ids:
        return None
    return spark.read.parquet(batch_dir(out, ids[-1]))
