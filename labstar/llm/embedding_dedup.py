"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by fast Hadamard transforms with random signs; its hash is the
nearest signed axis. Close vectors mostly share it. Every table joins several such
hashes, each probed at its `PROBES` nearest axes, and every vector is placed in all
buckets so found. Vectors that meet in a bucket are candidates, and their cosine,
in double precision, decides. With the parameters below, a pair at the threshold is
missed about once in 100,000.

Equal vectors are collapsed first and count as links of each other. Crowded buckets
are cut into blocks, and every two blocks are compared as matrices in a task of
their own; what leaves a task is a count per vector and the links of a spanning
forest, not the pairs. A pair that meets in several buckets is counted in the first.

Defined results: vectors that are null, zero, or hold null or non-finite components,
and vectors without a label, link with nothing; vectors of different length are not
compared; rows that share a vec_id are one node; an empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.llm.components import Stages, connected_components
from labstar.operators.rows import broadcast_if_small
from labstar.session import apply_defaults

THRESHOLD = 0.93
TABLES, HASHES, PROBES, ROTATIONS = 8, 2, 2, 3
BLOCK = 512
SEED = 20


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


def nearest_axes(vectors: np.ndarray) -> np.ndarray:
    """Codes of the nearest signed axes: rows x TABLES x HASHES x PROBES."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (TABLES * HASHES, ROTATIONS, width))
    codes = []
    for turns in signs:
        x = padded
        for turn in turns:
            x = hadamard(x * turn)
        axes = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :PROBES]
        codes.append(2 * axes + (np.take_along_axis(x, axes, axis=1) > 0))
    return np.stack(codes, axis=1).reshape(len(vectors), TABLES, HASHES, -1).astype(np.int32)


def _buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds to each vector its codes and the bucket numbers of all tables."""
    for batch in batches:
        for _, rows in batch.groupby(batch["embedding"].map(len)):
            codes = nearest_axes(np.stack(rows["embedding"]).astype(np.float64))
            numbers = codes[:, :, 0, :].astype(np.int64)
            for k in range(1, HASHES):
                numbers = (numbers[:, :, :, None] << 20 | codes[:, :, k, None, :]).reshape(len(rows), TABLES, -1)
            numbers += (np.arange(TABLES, dtype=np.int64) << 58)[None, :, None]
            yield rows.assign(codes=[c.tobytes() for c in codes], bucket=list(numbers.reshape(len(rows), -1)))


def first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest bucket number that the vectors of each pair share."""
    same = a[..., :, None] == b[..., None, :]
    shared = np.where(same, a[..., :, None], 1 << 19).min(axis=(-1, -2)).astype(np.int64)
    table = same.any(axis=(-1, -2)).all(axis=-1).argmax(axis=-1)
    codes = shared[np.arange(len(a)), table]
    number = codes[:, 0]
    for k in range(1, HASHES):
        number = number << 20 | codes[:, k]
    return number + (table.astype(np.int64) << 58)


def compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links among one group's vectors: node, other (a link's end) and linked rows."""
    vectors = np.stack(rows["embedding"]).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    left, right = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
    side = rows["block"].to_numpy()
    # Pairs inside a block belong to the task that compares the block with itself.
    apart = (side[left] != side[right]) | (rows["low"].iloc[0] == rows["high"].iloc[0])
    left, right = left[apart], right[apart]
    if not len(left):
        return pd.DataFrame({"node": [], "other": [], "linked": []}, dtype="int64")
    codes = np.stack([np.frombuffer(c, np.int32) for c in rows["codes"]]).reshape(len(rows), TABLES, HASHES, -1)
    own = np.concatenate(
        [
            first_meeting(codes[left[i : i + 65536]], codes[right[i : i + 65536]]) == rows["bucket"].iloc[0]
            for i in range(0, len(left), 65536)
        ]
    )
    left, right = left[own], right[own]
    copies = rows["copies"].to_numpy()
    linked = np.bincount(left, copies[right], len(rows)) + np.bincount(right, copies[left], len(rows))
    root, before = np.arange(len(rows)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
    ids = rows["node"].to_numpy()
    met = linked > 0
    return pd.DataFrame({"node": ids[met], "other": ids[root[met]], "linked": linked[met].astype("int64")})


def _compare_sorted(threshold: float):
    """Compares every run of rows of one group; a partition holds groups one after another."""
    keys = ["label", "size", "bucket", "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            marks = rows[keys].to_numpy()
            starts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1)]
            found = [compare(rows.iloc[a:b], threshold) for a, b in zip(starts, starts[1:], strict=False) if b - a > 1]
            rest = rows.iloc[starts[-1] :]
            if found:
                yield pd.concat(found, ignore_index=True)
        if rest is not None and len(rest) > 1:
            yield compare(rest, threshold)

    return run


def embedding_groups(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    n_links counts the other vectors linked directly; component_id is the smallest
    vec_id reachable over links, and that vector is kept.
    """
    stages = Stages(apply_defaults(embeddings.sparkSession), "embeddings")
    rows = embeddings.select("vec_id", "label", "embedding")
    sound = F.expr(
        "label IS NOT NULL AND vec_id IS NOT NULL AND embedding IS NOT NULL"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
        " AND exists(embedding, x -> x != 0)"
    )
    sound = F.coalesce(sound, F.lit(False))
    distinct = rows.where(sound).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    schema = "label INT, embedding ARRAY<FLOAT>, node BIGINT, copies BIGINT, codes BINARY, bucket ARRAY<BIGINT>"
    placed = stages.keep(distinct.mapInPandas(_buckets, schema).withColumn("size", F.size("embedding")))
    keys = ["label", "size", "bucket"]
    counts = placed.select("label", "size", F.explode("bucket").alias("bucket")).groupBy(keys).count().where("count > 1")
    counts = stages.keep(counts.select(*keys, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    meeting = placed.withColumn("bucket", F.explode("bucket")).join(broadcast_if_small(counts), keys)
    spread = meeting.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn(
        "with_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    spread = spread.withColumn("low", F.least("block", "with_block")).withColumn("high", F.greatest("block", "with_block"))
    group = [*keys, "low", "high"]
    found = spread.select(*group, "block", "node", "copies", "codes", "embedding").repartition(*group)
    links = stages.keep(
        found.sortWithinPartitions(*group).mapInPandas(_compare_sorted(threshold), "node BIGINT, other BIGINT, linked BIGINT")
    )
    components = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")), stages)
    linked = links.groupBy("node").agg(F.sum("linked").alias("linked")).join(components, "node", "left")
    named = stages.keep(
        placed.select("label", "embedding", "node", "copies").join(linked, "node", "left").select(
            "label",
            "embedding",
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    result = rows.where(sound).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return result.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is at least the threshold."""
    return embedding_groups(spark.read.parquet(f"{base.rstrip('/')}/embeddings.parquet"))
