"""Exact de-duplication of texts with disk-backed streaming state.

The documents are read as a stream. For every text digest a RocksDB state store
keeps, without expiry, how often the text was seen and which row stays: its
document id and where its content lies (file and row). New files can arrive
later; a run over the same state folder then continues from what it knows.

A digest seen more than once is a hit, and all its texts must be equal byte for byte. To
check that, documents are counted by digest and whole text: copies are reduced to one before
they are shuffled, and a digest left with more than one text is a collision. Rows with such a
digest are grouped again by their whole text.

Of equal texts the row with the largest doc_id stays. Defined results: a null
text is empty; a null doc_id counts as the smallest; of rows that repeat a doc_id
one stays; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.llm.components import Stages
from labstar.session import apply_defaults, disk_backed_state, fresh_dir
from labstar.sources.tables import read_files_as_stream

def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _rows(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Each document with its digest and its locator, the place of its content."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        digest(text).alias("digest"),
        F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at"),
        text.alias("text"),
    )


def update_state(spark: SparkSession, path: str, state: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Take the files under `path` that the state has not seen into it.

    Returns the whole state: digest, stays (the locator of the row that stays)
    and n (how many rows have the digest).
    """
    with disk_backed_state(spark):
        seen = _rows(read_files_as_stream(spark, path, "doc_id BIGINT, text STRING"), digest)
        kept = seen.groupBy("digest").agg(F.max("at").alias("stays"), F.count("*").alias("n"))
        writer = kept.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
        writer.option("checkpointLocation", state).start().awaitTermination()
        stored = spark.read.format("statestore").load(state)
    values = stored.schema["value"].dataType.names
    return stored.select("key.digest", F.col("value")[values[0]].alias("stays"), F.col("value")[values[1]].alias("n"))


def _collisions(documents: DataFrame) -> DataFrame:
    """Digests that different texts share."""
    texts = documents.groupBy("digest", "text").count()
    return texts.groupBy("digest").count().where("count > 1").select("digest")


def deduplicate_exact(
    spark: SparkSession, path: str, state: str | None = None, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256."""
    apply_defaults(spark)
    known = update_state(spark, path, state or fresh_dir(spark, "exact_dedup_state"), digest)
    documents = _rows(spark.read.schema("doc_id BIGINT, text STRING").parquet(path), digest)
    rows = documents.withColumn("text_sha256", sha256(F.col("text"))).drop("text")
    stages = Stages(spark, "exact_dedup")
    # Both sides are stored rows, so a text that very many documents share can be split.
    groups, rows, wrong = stages.keep(known), stages.keep(rows), stages.keep(_collisions(documents))
    found = rows.join(groups, "digest")
    if not wrong.isEmpty():
        mixed = documents.join(wrong, "digest", "left_semi").withColumn("text_sha256", sha256(F.col("text")))
        groups = mixed.groupBy("digest", "text").agg(F.max("at").alias("stays"), F.count("*").alias("n"))
        mixed = mixed.join(groups, ["digest", "text"]).drop("text")
        found = found.join(wrong, "digest", "left_anti").unionByName(mixed)
    return found.select(
        F.col("at.doc_id").alias("doc_id"),
        F.col("stays.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("at") == F.col("stays")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    return deduplicate_exact(spark, f"{base.rstrip('/')}/documents.parquet")
