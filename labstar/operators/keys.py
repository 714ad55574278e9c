"""Dense surrogate keys 1..N without funnelling rows through one partition.

Rows are hashed into a bounded number of buckets. Each bucket numbers its own
rows in natural-key order (buckets spread over all shuffle partitions); a
running total over the per-bucket counts, at most ``buckets`` rows, gives every
bucket its offset, and that small table is broadcast back. For unique natural
keys the assignment is deterministic, so recomputing a lost partition yields
the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID_PREFIX = 3
DIMENSION_BUCKETS = 4096
FACT_BUCKETS = 16384


def surrogate_keys(
    df: DataFrame,
    natural_key: list[str],
    key_name: str,
    key_type: str = "int",
    buckets: int = DIMENSION_BUCKETS,
) -> DataFrame:
    """Adds ``key_name`` numbering the rows 1..N, ordered by bucket, then natural key.

    Two passes read ``df``: the per-bucket counts (after pruning, only the key
    columns) and the ranking. When ``df`` is an expensive plan, stage it first
    (see ``warehouse.full_refresh``) so both passes read stored rows.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in natural_key]), F.lit(buckets)).cast("int")
    tagged = df.withColumn("__bucket", bucket)
    counts = tagged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__bucket", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__bucket").orderBy(*[F.col(c).asc_nulls_first() for c in natural_key])
    ranked = tagged.withColumn("__rank", F.row_number().over(within))
    keyed = ranked.join(F.broadcast(offsets), "__bucket")
    return keyed.withColumn(key_name, (F.col("__offset") + F.col("__rank")).cast(key_type)).drop(
        "__bucket", "__rank", "__offset"
    )


def stored_row_keys(stored: DataFrame, key_name: str, key_type: str = "bigint") -> DataFrame:
    """Adds ``key_name`` numbering the rows of written Parquet files 1..N, by file, then place in it.

    The files hold the order, so no row is shuffled or sorted; only the row counts per
    file are collected into offsets.
    """
    tagged = stored.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    counts = tagged.groupBy("__file").agg(F.count("*").alias("__rows"))
    offsets = counts.select("__file", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    keyed = tagged.join(F.broadcast(offsets), "__file")
    return keyed.withColumn(key_name, (F.col("__offset") + F.col("__row") + 1).cast(key_type)).drop("__file", "__row", "__offset")


def positions(df: DataFrame, group: str, order: list[str], id_col: str, name: str) -> DataFrame:
    """Adds ``name``, numbering each group's rows from 1 by ``order`` (ascending), then by id.

    A group is cut into blocks of equal order values and id prefix. Blocks are
    numbered on their own and offset by the rows of the blocks before them, so a
    group with a large share of all rows is not sorted in one task. Reads ``df``
    twice: stage an expensive plan first.
    """
    block = F.struct(group, *order, F.substring(id_col, 1, ID_PREFIX).alias("prefix"))
    tagged = df.withColumn("__block", block)
    before = Window.partitionBy(f"__block.{group}").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("__block").agg(F.count("*").alias("__rows")).select(
        "__block", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset")
    )
    ranked = tagged.withColumn("__rank", F.row_number().over(Window.partitionBy("__block").orderBy(id_col)))
    joined = ranked.join(offsets, "__block")
    return joined.withColumn(name, (F.col("__offset") + F.col("__rank")).cast("int")).drop("__block", "__rank", "__offset")
