"""A corpus clean-up from raw documents to packed training sequences.

`run` sends the documents table through the stages in order. Every stage takes what
the one before it kept, and is written before the next one reads it, so a lost
executor repeats no earlier stage. All stages but the last return the columns of
documents. The last one returns the pieces of the training sequences with their texts.

Defined results: null texts are empty and fill no room; documents without an id are told apart by
their texts; rows that share a doc_id are taken for copies of one document; of documents that tie as
copies the smallest doc_id stays; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.llm.components import Stages
from labstar.llm.line_dedup import deduplicate_lines
from labstar.llm.packing import pack_documents
from labstar.llm.simhash_dedup import simhash_groups
from labstar.llm.toxicity import score_toxicity


def row_id() -> Column:
    """The doc_id, or a hash of the text for documents without one."""
    return F.coalesce("doc_id", F.xxhash64("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    scores = score_toxicity(docs.withColumn("doc_id", row_id()), labels)
    toxic = scores.where("predicted = 1").select(F.col("doc_id").alias("toxic_id")).distinct()
    return docs.join(toxic, row_id() == F.col("toxic_id"), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones; those with nothing left go."""
    left = deduplicate_lines(docs).where("n_removed = 0 OR trim(document.text) != ''").select("document.*")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    staying = simhash_groups(docs).where("doc_id <=> component_id").select("doc_id").distinct()
    return docs.join(staying, docs.doc_id.eqNullSafe(staying.doc_id), "left_semi")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents packed into training sequences: bin_id, doc_id, start_word, n_words and text.

    The pieces of one bin_id make one sequence; a piece keeps the white space behind its words.
    """
    pieces = pack_documents(docs.withColumn("doc_id", row_id())).withColumnRenamed("doc_id", "row_id")
    texts = docs.groupBy(row_id().alias("row_id")).agg(F.min("doc_id").alias("doc_id"), F.min("text").alias("text"))
    words = F.regexp_extract_all("text", F.lit(r"\S+\s*"), F.lit(0))
    piece = F.array_join(F.slice(words, F.col("start_word").cast("int") + 1, F.col("n_words").cast("int")), "")
    return pieces.join(texts, "row_id").select("bin_id", "doc_id", "start_word", "n_words", F.coalesce(piece, F.lit("")).alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and pack the documents of one folder of tables."""
    stages = Stages(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stages.keep(stage(spark, docs, sf_dir))
        stages.drop_earlier()
    return docs
