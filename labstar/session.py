"""Session settings the jobs rely on, and where they keep their work.

``apply_defaults`` pins the session time zone to UTC (days and hours in every
query are UTC calendar units) and turns on adaptive execution with skew-join
splitting, because one report can hold a large share of all results.

``work_root`` is the shared folder for checkpoints, stream state and written
runs. It is the cluster's ``spark.checkpoint.dir``; only a local-mode session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# Keeps the state of streams on disk, where it may outgrow an executor's memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Preallocated files would take megabytes for each partition, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside the block keep their state in RocksDB."""
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    for key, value in DISK_STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for job output and state"
            )
        root = tempfile.mkdtemp(prefix="labstar-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def home_dir(spark: SparkSession, label: str, base: str) -> str:
    """The fixed folder where all runs of one kind over the tables of ``base`` are kept."""
    owner = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/labstar/{label}/{owner}"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/labstar/{label}/{uuid.uuid4().hex}"
