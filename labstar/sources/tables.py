"""Typed scans of the tables, as batch or as file streams.

A table lives at ``{base}/{name}.parquet``, either as one file or as a
directory of part files. Reads always use the declared schema, so Catalyst can
push filters and column pruning straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labstar.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch scan of one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def read_stream(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """File-stream scan of one table with its declared schema."""
    return read_files_as_stream(spark, table_path(base, name), TABLES[name], max_files_per_trigger)


def read_files_as_stream(
    spark: SparkSession, path: str, schema: StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """File-stream scan of one Parquet file, or of a directory of part files.

    The file source needs a directory or a glob; a bracketed glob on the final
    dot matches a single file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    head, _, tail = path.rpartition(".")
    return reader.parquet(path if _is_directory(spark, path) else f"{head}[.]{tail}")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


class Tables:
    """Lazy accessor for the tables under one base folder: ``Tables(spark, base).patients``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
