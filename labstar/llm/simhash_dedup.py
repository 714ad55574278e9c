"""SimHash near-duplicates through segment bit counts.

A document's fingerprint has a bit set if over half of its shingles' hashes have
it set. Fingerprints within a few differing bits are links.

To find them, every two-bit segment of a fingerprint is mapped to its bit count
(0, 1 or 2). The Manhattan distance of two such count vectors never exceeds the
number of differing bits. Split into more than d / 2 blocks of segments, vectors within
distance d are within distance 1 in at least one block. So each fingerprint is
placed in its own grid cell of every block and looks into the neighbouring cells
one step up; cells that meet give candidates, and counting the differing bits
decides exactly. Equal fingerprints are collapsed first.

Defined results: a null text is empty; a text with fewer words than a shingle has
one shingle of all its words; a text without words has fingerprint zero, linked
like any other; rows that repeat a doc_id share a result each; a null doc_id is
compared too, but represents a group only if all its ids are null; an empty table
gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.llm.components import Stages, connected_components
from labstar.session import apply_defaults

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
SEGMENTS = 32
# Shingle hashes whose bits are counted at once; bounds memory for very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's 64-bit SimHash; 0 if it has no words."""
    # On bytes, lower() changes A-Z only and split() knows ASCII white space only.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest, seed = xxhash.xxh64_intdigest, SEED
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    hashes = [digest(run, seed) for run in map(b" ".join, runs)] or [digest(b" ".join(words), seed)]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = np.array(hashes[i : i + CHUNK], dtype="<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.array([fingerprint(text, shingle_words) for text in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": codes.view(np.int64)})

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id BIGINT, fingerprint BIGINT")


def _cells(prints: DataFrame, max_distance: int, steps: bool) -> DataFrame:
    """The grid cell of every fingerprint in each block; with steps, also those one step up."""
    blocks = max(2, max_distance // 2 + 1)
    cells = []
    for k in range(blocks):
        first, last = k * SEGMENTS // blocks, (k + 1) * SEGMENTS // blocks
        low_bits = sum(1 << 2 * j for j in range(last - first))
        bits = F.shiftrightunsigned("fingerprint", 2 * first)
        # Bit counts of the block's segments, in two bits each; a step up never carries over.
        own = bits.bitwiseAND(F.lit(low_bits)) + F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(low_bits))
        cells.append(F.struct(F.lit(k).alias("block"), own.alias("cell")))
        for j in range(last - first) if steps else ():
            free = F.shiftrightunsigned(own, 2 * j).bitwiseAND(F.lit(3)) < 2
            cells.append(F.when(free, F.struct(F.lit(k).alias("block"), (own + F.lit(1 << 2 * j)).alias("cell"))))
    spread = prints.select("fingerprint", F.explode(F.array(*cells)).alias("at")).where("at IS NOT NULL")
    return spread.select("fingerprint", "at.block", "at.cell")


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most max_distance bits."""
    looking = _cells(prints, max_distance, steps=True).withColumnRenamed("fingerprint", "a")
    placed = _cells(prints, max_distance, steps=False).withColumnRenamed("fingerprint", "b")
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return looking.join(placed, ["block", "cell"]).where(near).select("a", "b")


def simhash_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id reachable over links, the document's own
    included.
    """
    spark = apply_defaults(documents.sparkSession)
    stages = Stages(spark, "simhash")
    marked = stages.keep(fingerprints(documents, shingle_words))
    distinct = stages.keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_fingerprints(distinct.select("fingerprint"), max_distance), stages)
    groups = distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stages.keep(groups.join(smallest, "component").select("fingerprint", "component_id"))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    return simhash_groups(spark.read.parquet(f"{base.rstrip('/')}/documents.parquet"))
