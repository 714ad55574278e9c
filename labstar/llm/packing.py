"""Best-fit packing of documents into training sequences, under conflicts.

Documents are packed into bins of `capacity` words. No bin holds two documents of
one source or of one duplicate cluster, so a sequence never repeats itself and
always mixes sources. Open bins are ordered by the room they have left and carry a
bitmap of their sources and one of their clusters. From the first bin with enough
room the search moves on to the next larger ones until the bitmaps allow one: the
tightest compatible bin.

Longer documents are cut: full pieces fill a bin each, the rest is packed like a
document. Documents are spread over shards by a hash of their id and each shard is
packed on its own, which bounds a task's rows whatever a source or cluster holds.
Only lengths and keys are shuffled, never texts.

With one very common source, bins cannot be fewer than that source's documents.

Defined results: a null text is empty; empty documents take no room but stand in a
bin; a null source or cluster conflicts with nothing; repeated rows are packed
each; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.llm.simhash_dedup import simhash_groups
from labstar.session import apply_defaults

CAPACITY = 1024
SHARD_DOCUMENTS = 8192


def pack(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of every document; lengths are at most the capacity, -1 means no key."""
    bins = [0] * len(lengths)
    rooms: list[tuple[int, int]] = []
    held: list[tuple[int, int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        source = 1 << sources[i] if sources[i] >= 0 else 0
        cluster = 1 << clusters[i] if clusters[i] >= 0 else 0
        for at in range(bisect_left(rooms, (lengths[i], -1)), len(rooms)):
            room, chosen = rooms[at]
            if not (held[chosen][0] & source or held[chosen][1] & cluster):
                del rooms[at]
                break
        else:
            room, chosen = capacity, len(held)
            held.append((0, 0))
        held[chosen] = (held[chosen][0] | source, held[chosen][1] | cluster)
        insort(rooms, (room - lengths[i], chosen))
        bins[i] = chosen
    return bins


def cluster_of_text() -> F.Column:
    """The default duplicate cluster: documents that differ in letter case only."""
    return F.xxhash64(F.lower("text"))


def pack_documents(
    documents: DataFrame, capacity: int = CAPACITY, cluster: F.Column | None = None, groups: DataFrame | None = None
) -> DataFrame:
    """One row per packed piece: bin_id, doc_id, start_word, n_words.

    A piece is the document's words from start_word on. `cluster` names the
    duplicate cluster of each document; without it, equal texts are one cluster.
    `groups` names it by doc_id and component_id instead.
    """
    apply_defaults(documents.sparkSession)
    shards = max(1, -(-documents.count() // SHARD_DOCUMENTS))
    sized = documents.select(
        "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("words"),
        F.xxhash64("source").alias("source_key"),
        F.col("source").isNotNull().alias("has_source"),
        (cluster if cluster is not None else cluster_of_text()).alias("cluster_key"),
        F.pmod(F.xxhash64("doc_id", "source"), F.lit(shards)).alias("shard"),
    )

    if groups is not None:
        # Joined behind the word counts, so that no text is shuffled.
        keys = groups.groupBy(F.col("doc_id").alias("grouped_id")).agg(F.min("component_id").alias("cluster_key"))
        sized = sized.drop("cluster_key").join(keys, F.col("doc_id").eqNullSafe(F.col("grouped_id")), "left").drop("grouped_id")

    def pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["words", "doc_id"], ascending=[False, True], kind="stable", ignore_index=True)
        full = rows["words"] // capacity
        rest = rows["words"] - full * capacity
        left = rows[(rest > 0) | (rows["words"] == 0)].index
        sources, _ = pd.factorize(rows["source_key"].where(rows["has_source"]).astype("Int64")[left])
        clusters, _ = pd.factorize(rows["cluster_key"].astype("Int64")[left])
        bins = pack(rest[left].tolist(), sources.tolist(), clusters.tolist(), capacity)
        packed = pd.DataFrame(
            {"bin": bins, "doc_id": rows["doc_id"][left], "start_word": full[left] * capacity, "n_words": rest[left]}
        )
        long = rows.loc[rows.index.repeat(full)]
        pieces = pd.DataFrame(
            {"doc_id": long["doc_id"], "start_word": long.groupby(level=0).cumcount() * capacity, "n_words": capacity}
        )
        pieces["bin"] = range(max(bins, default=-1) + 1, max(bins, default=-1) + 1 + len(pieces))
        result = pd.concat([packed, pieces], ignore_index=True)
        result["bin_id"] = (int(rows["shard"][0]) << 32) + result["bin"]
        return result[["bin_id", "doc_id", "start_word", "n_words"]]

    return sized.groupBy("shard").applyInPandas(
        pack_shard, "bin_id BIGINT, doc_id BIGINT, start_word BIGINT, n_words BIGINT"
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences, near copies apart."""
    documents = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")
    return pack_documents(documents, groups=simhash_groups(documents.withColumn("text", F.lower("text"))))
