"""Resampling of documents towards a target distribution, by hashed n-gram importance.

Every run of one or two consecutive words falls into one of a fixed number of buckets.
A bucket's gain is the log-ratio of its smoothed shares in the target texts and in the
documents; a document's weight is the mean gain of its n-grams. Documents are then drawn
without replacement, more likely the higher their weight: random noise that derives from the
document id is added to each weight, and the highest sums are drawn.

N-grams repeat a lot. Each task therefore interns them block by block in an open-addressed
table of NumPy arrays, addressed by their xxhash64 and verified byte by byte, so that two
n-grams with one hash stay apart. A slot holds the n-gram's bucket and count; the slot numbers of
all occurrences gather the gains of a document.

Ranks are exact and need no global sort: scores are whole numbers within a fixed range, so the
number of better documents is a running total over a small table, and only documents of equal
score are sorted among each other.

Defined results: null texts and texts without words have no n-grams and weight 0; a null doc_id
draws its noise as an empty one; rows that repeat a doc_id are documents of their own, with the same
noise; without target texts all gains compare with an even distribution; an empty table gives no rows;
other columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labstar.llm.components import Stages
from labstar.session import apply_defaults

BUCKETS = 10_000
# Documents with fewer words are never drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
# Words whose n-grams are interned together; it bounds a task's memory, not a text's length.
BLOCK_WORDS = 200_000
# Texts that are taken together, in bytes; a longer text is taken alone.
BLOCK_BYTES = 8_000_000

BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((BYTES >= ord("A")) & (BYTES <= ord("Z")), BYTES + 32, BYTES).astype(np.uint8)
# Digits, letters and everything outside ASCII belong to words.
IN_WORD = (BYTES >= 0x80) | ((LOWER >= ord("a")) & (LOWER <= ord("z"))) | ((BYTES >= ord("0")) & (BYTES <= ord("9")))


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word; `offsets` are the borders of the texts in `data`."""
    inside = IN_WORD[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # Words also end where a text does.
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starts[borders], ends[borders - 1] = inside[borders], inside[borders - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def same_bytes(joined: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the `lengths` bytes of `joined` at a and at b are equal, eight bytes at a time.

    `joined` ends with eight spare bytes."""
    eight = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    equal, at, step = np.ones(len(a), bool), np.arange(len(a)), 0
    while len(at):
        left = np.minimum(lengths[at] - step, 8).astype(np.uint64)
        differ = (eight[a[at] + step] ^ eight[b[at] + step]) << (np.uint64(64) - 8 * left)
        equal[at] = differ == 0
        step += 8
        at = at[(differ == 0) & (lengths[at] > step)]
    return equal


@dataclass
class InternTable:
    """The different n-grams of a block: a slot for each, and the slot of every occurrence."""

    slots: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def intern(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: int, digest=xxhash.xxh64_intdigest) -> InternTable:
    """Intern the byte strings joined[start:end]; `joined` ends with eight spare bytes."""
    raw = joined.tobytes()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    keys = np.fromiter((digest(raw[a:b]) for a, b in spans), np.uint64, len(starts))
    lengths = ends - starts
    size = 1 << max(2 * len(keys) - 1, 1).bit_length()
    owners = np.full(size, -1)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    open_ = np.arange(len(keys))
    while len(open_):
        at = slots[open_]
        free = owners[at] < 0
        owners[at[free]] = open_[free]
        owner = owners[at]
        equal = (keys[owner] == keys[open_]) & (lengths[owner] == lengths[open_])
        maybe = np.flatnonzero(equal & (owner != open_))
        equal[maybe] = same_bytes(joined, starts[owner[maybe]], starts[open_[maybe]], lengths[open_[maybe]])
        open_ = open_[~equal]
        slots[open_] = (slots[open_] + 1) & (size - 1)
    taken = np.flatnonzero(owners >= 0)
    owner = owners[taken]
    bucket = np.zeros(size, np.int64)
    spans = zip(starts[owner].tolist(), ends[owner].tolist(), strict=True)
    bucket[taken] = [zlib.crc32(raw[a:b]) % buckets for a, b in spans]
    return InternTable(slots, bucket, np.bincount(slots, minlength=size))


def ngram_tables(data: np.ndarray, offsets: np.ndarray, buckets: int) -> Iterator[tuple[InternTable, np.ndarray]]:
    """The n-grams of all texts, block by block, with the text number of every occurrence."""
    starts, ends, texts = find_words(data, offsets)
    for first in range(0, len(starts), BLOCK_WORDS):
        # One word more, for the pair that crosses the block's end.
        part = slice(first, first + BLOCK_WORDS + 1)
        begin, text = starts[part], texts[part]
        length = ends[part] - begin
        at = np.cumsum(length + 1) - length - 1
        number = np.repeat(np.arange(len(begin)), length)
        source = np.arange(len(number)) + (begin - np.cumsum(length) + length)[number]
        joined = np.full(len(number) + len(begin) + 8, ord(" "), np.uint8)
        joined[np.arange(len(number)) + number] = LOWER[data[source]]
        singles = min(BLOCK_WORDS, len(begin))
        pairs = np.flatnonzero(text[1:] == text[:-1])
        table = intern(
            joined,
            np.concatenate([at[:singles], at[pairs]]),
            np.concatenate([(at + length)[:singles], (at + length)[pairs + 1]]),
            buckets,
        )
        yield table, np.concatenate([text[:singles], text[pairs]])


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of an Arrow column in blocks: number of the first text, bytes, and borders."""
    column = column.cast(pa.large_string())
    borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    content = column.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(borders, borders[first] + BLOCK_BYTES, "right")) - 1, first + 1)
        yield first, data[borders[first] : borders[last]], borders[first : last + 1] - borders[first]
        first = last


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, borders in text_blocks(batch.column("text")):
                for table, _ in ngram_tables(data, borders, buckets):
                    total += np.bincount(table.buckets, table.counts, buckets).astype(np.int64)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})

    counted = texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "bucket BIGINT, n BIGINT")
    total = np.zeros(buckets, np.int64)
    # At most one row per bucket.
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of smoothed target and document shares, rounded down."""
    buckets, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    ratios = [
        float(t + 1) * float(all_documents + buckets) / (float(s + 1) * float(all_target + buckets))
        for s, t in zip(documents.tolist(), target.tolist(), strict=True)
    ]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])


def document_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain of the document's n-grams, rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, pairs, sums = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for first, data, borders in text_blocks(batch.column("text")):
                n = len(borders) - 1
                part = slice(first, first + n)
                pairs[part] = np.bincount(find_words(data, borders)[2], minlength=n)
                for table, text in ngram_tables(data, borders, len(gains)):
                    features[part] += np.bincount(text, minlength=n)
                    sums[part] += np.bincount(text, gains[table.buckets][table.slots], n).astype(np.int64)
            weight = sums // np.maximum(features, 1)
            columns = {"doc_id": batch.column("doc_id"), "n_words": pairs, "n_features": features, "weight": weight}
            yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id BIGINT, n_words BIGINT, n_features BIGINT, weight BIGINT")


def with_score(weighted: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds score: the weight plus Gumbel noise drawn from the seed and the document id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    return weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def resampled(
    documents: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight, score and rank.

    Of the documents with enough words, `percent` are drawn; rank numbers them from the highest
    score on, ties by doc_id, and is null for all others. Both tables need a column text.
    """
    stages = Stages(apply_defaults(documents.sparkSession), "resampling")
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    scored = stages.keep(with_score(document_weights(documents, gains), seed))
    able = F.col("n_words") >= least_words
    # Gains and noise are bounded, so there are few different scores however many documents.
    per_score = stages.keep(scored.where(able).groupBy("score").count())
    to_draw = (per_score.agg(F.sum("count")).first()[0] or 0) * percent // 100
    better = F.coalesce(F.sum("count").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = per_score.select("score", better.alias("better")).where(F.col("better") < to_draw)
    # The noise spreads even equal texts, so no score holds more than a small share of the rows.
    order = Window.partitionBy("score").orderBy("doc_id", "n_features", "weight")
    ranked = scored.where(able).join(drawn, "score").withColumn("rank", F.col("better") + F.row_number().over(order))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= to_draw, F.col("rank")))
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    rest = scored.join(drawn.select("score", F.lit(True).alias("drawn")), "score", "left").where(~able | F.col("drawn").isNull())
    return ranked.select(*columns, "rank").unionByName(rest.select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which documents to train on so that they resemble the benchmark's texts, and in which order."""
    folder = base.rstrip("/")
    rows = resampled(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")
