"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.session import fresh_dir
from labstar.sources.store import remove_own


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Stages:
    """Tables written to the session's shared work folder, to cut lineage."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = fresh_dir(spark, label)
        self.written = 0

    def keep(self, table: DataFrame) -> DataFrame:
        """The table as written; shuffle files that only the write needed go at once."""
        self.written += 1
        path = f"{self.folder}/{self.written:03d}"
        before = self.spark.conf.get(CLEANUP)
        self.spark.conf.set(CLEANUP, "true")
        try:
            table.write.parquet(path)
        finally:
            self.spark.conf.set(CLEANUP, before)
        return self.spark.read.schema(table.schema).parquet(path)

    def drop_earlier(self) -> None:
        """Delete all tables but the last one, once nothing reads them any more."""
        for number in range(1, self.written):
            remove_own(self.spark, f"{self.folder}/{number:03d}")


def connected_components(links: DataFrame, stages: Stages) -> DataFrame:
    """node and component (the smallest node reachable) for every linked node.

    `links` has two bigint columns a and b; direction, repeats and self-links do
    not matter. Each round links every node's larger neighbours, then its smaller
    ones, to the smallest node it sees, until all components are stars. The
    smallest neighbours are written before they are joined, so that both sides of
    the join are plain shuffles and a node with very many links can be split.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        return stages.keep(pairs.groupBy("a").agg(F.min("b").alias("m")))

    pairs = stages.keep(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        size = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or size[0] == 0:
            return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = size
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("a", F.least("a", "m").alias("m"))
        down = stages.keep(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        low = smallest(down)
        across = down.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = stages.keep(across.unionByName(low.select("a", F.col("m").alias("b"))).distinct())
