"""Line de-duplication across documents, tolerant of a few changed words.

A line is a repeat if an earlier line (by doc_id, then position) has the same words.
With at least `MIN_WORDS` words in both, it is one too if they become the same by
replacing, adding or dropping one word, or one in `WORDS_PER_EDIT` of the shorter
line's words if that is more. Repeats are removed; the earliest line stays.

Equal lines are collapsed first. Lines that allow one edit are found by their deletion
neighbourhoods: every such line emits its hash and the hashes of itself without each one
word, equal hashes meet, and the edit distance of the lines decides:

* lines that agree without the word at the same place differ in that word;
* a line that equals another one without a word lacks just that word.

Within such a meeting every line is compared with the earliest one only, so no group
ever forms all its pairs. Two lines one word apart share their first or their last
words, up to a length fixed by the line's own. So a line leaves out only words behind
the first ones it shares, or before the last ones; lines that share neither with any
other line emit nothing.

Longer lines are found by parts of their words. A line's words, of which repeated ones are
told apart by their number, are dealt to more parts by hash than the allowed edits can change,
so near lines agree in the whole of at least one part. Each line is first compared with the
earliest one that has a part in common with it. What this leaves open is compared with all the
others that do, up to the earliest near line found so far. So no near line is missed, and lines that
are near the first of a large group never form its pairs. Lengths and signatures, which
cannot be far apart for near lines, rule out most other pairs before any text is read.

Defined results: null texts stay null; lines without words always stay; documents without
an id stay unchanged; rows that share a doc_id are read as one document and keep the
same lines if they are copies; an empty table gives no rows; all other columns are
kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labstar.llm.components import Stages
from labstar.operators.rows import broadcast_if_small
from labstar.session import apply_defaults

MIN_WORDS = 5
WORDS_PER_EDIT = 20
# From this length on more than one edit is allowed.
LONG_WORDS = 2 * WORDS_PER_EDIT
# Documents whose lines are read together; it bounds a task's memory, not a text's length.
READ_TOGETHER = 200
WHOLE, SHORTENED, CHANGED = 0, 1, 2
# An odd base has an inverse modulo 2**64, so a word can be taken out of a hash.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def shared_ends(words: list[bytes]) -> list[int]:
    """Keys of the first (even) and last words (odd), at least one of which near lines share."""
    keys = []
    # The longer of two lines may cross a power of two, so the shorter prepares for it.
    for length in {1 << (n // 2).bit_length() - 1 for n in (len(words), len(words) + 1)}:
        for end, part in enumerate((words[:length], words[-length:])):
            key = xxhash.xxh64_intdigest(b" ".join(part), 2 * length + end)
            keys.append((key & ~1 | end) - (1 << 63))
    return keys


def word_parts(lines: list[list[bytes]]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each line the hashes of its parts, one of which near lines share, and its signature.

    An edit takes one numbered word away, adds one, or both. So it changes two parts and
    two bits of the signature at most.
    """
    lengths = np.array([len(words) for words in lines])
    line = np.repeat(np.arange(len(lines)), lengths)
    words = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(lines)), np.uint64, lengths.sum())
    in_line = words + line.astype(np.uint64) * np.uint64(BASE)
    order = np.argsort(in_line)
    at = np.arange(len(order))
    new = np.append(True, in_line[order][1:] != in_line[order][:-1])
    number = np.empty_like(words)
    number[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    words = (words ^ number * np.uint64(BASE)) * np.uint64(INVERSE)
    words ^= words >> np.uint64(32)
    signatures = np.bitwise_xor.reduceat(np.uint64(1) << (words >> np.uint64(58)), np.cumsum(lengths) - lengths)

    # The shorter of two near lines sets the edits, so a line prepares for the shortest it may be near to.
    most = lengths // WORDS_PER_EDIT
    least = np.maximum(-((WORDS_PER_EDIT - 1 - lengths) // (WORDS_PER_EDIT + 1)), LONG_WORDS // WORDS_PER_EDIT)
    found = []
    for edits in (most, least):
        # Rounded up to three binary digits, so that these two stand for all between them.
        step = np.maximum(np.log2(edits).astype(int) - 2, 0)
        parts = 2 * (-(-edits >> step) << step) + 1
        start = np.cumsum(parts) - parts
        part = np.arange(parts.sum()) - np.repeat(start, parts)
        sums = ((np.repeat(parts, parts) << 32) + part).astype(np.uint64) * np.uint64(BASE)
        np.add.at(sums, start[line] + (words % parts.astype(np.uint64)[line]).astype(int), words)
        found.append((parts, np.split(sums.view(np.int64), start[1:])))
    (counts, own), (other_counts, other) = found
    same = counts == other_counts
    return [a if equal else np.append(a, b) for a, b, equal in zip(own, other, same, strict=True)], signatures.view(np.int64)


def neighbourhood(line: str, head: bool = True, tail: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the line's words, whole and without each one word, and their kinds.

    `head` and `tail` say whether another line shares the first or the last words;
    the word that differs lies behind the former or before the latter.
    """
    words = np.array([xxhash.xxh64_intdigest(word) for word in line.encode("utf-8", "replace").split()], dtype=np.uint64)
    n = len(words)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.array([1] + [BASE] * n, dtype=np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:n])])
        without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(INVERSE)
        # Each place has a hash of its own, so only changes at one place meet.
        changed = (without ^ powers[1:]) * np.uint64(INVERSE)
    length = 1 << max((n // 2).bit_length() - 1, 0)
    at = np.arange(n)
    open_places = (head & (at >= length)) | (tail & (at < n - length))
    without, changed = np.unique(without[open_places]), changed[open_places]
    hashes = np.concatenate([sums[-1:], without, changed]).view(np.int64)
    return hashes, np.repeat([WHOLE, SHORTENED, CHANGED], [1, len(without), len(changed)]).astype(np.int32)


def one_word_apart(a: str, b: str) -> bool:
    """Whether at most one word is replaced, added or dropped between the lines."""
    x, y = a.split(), b.split()
    shortest, longest = sorted((len(x), len(y)))
    head = next((i for i, (p, q) in enumerate(zip(x, y, strict=False)) if p != q), shortest)
    tail = next((i for i, (p, q) in enumerate(zip(x[::-1], y[::-1], strict=False)) if p != q), shortest)
    return longest - shortest <= 1 and head + tail >= longest - 1


def within_edits(a: list[str], b: list[str], most: int) -> bool:
    """Whether at most `most` words are replaced, added or dropped between the lines."""

    def equal_until(i: int, shift: int) -> int:
        while i < len(a) and i + shift < len(b) and a[i] == b[i + shift]:
            i += 1
        return i

    # How far into a each shift of places gets with the edits so far.
    reached = {0: equal_until(0, 0)}
    for edits in range(most + 1):
        if reached.get(len(b) - len(a), -1) >= len(a):
            return True
        after = {}
        for shift in range(-edits - 1, edits + 2):
            i = max(reached.get(shift, -2) + 1, reached.get(shift - 1, -2), reached.get(shift + 1, -2) + 1)
            if (i := min(i, len(a), len(b) - shift)) >= 0:
                after[shift] = equal_until(i, shift)
        reached = after
    return False


def _lines(documents: DataFrame) -> DataFrame:
    """Every line with words: its place, length, a digest of its words, and the keys where near lines meet."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), READ_TOGETHER):
                part = batch.iloc[start : start + READ_TOGETHER]
                found, long_lines = [], []
                for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                    for number, line in enumerate(text.encode("utf-8", "replace").split(b"\n")):
                        words = line.split()
                        if not words:
                            continue
                        ends = shared_ends(words) if MIN_WORDS <= len(words) <= LONG_WORDS else None
                        if len(words) >= LONG_WORDS:
                            long_lines.append((len(found), words))
                        found.append([doc_id, number, len(words), xxhash.xxh3_128_digest(b" ".join(words)), ends, None, 0])
                if long_lines:
                    parts, signatures = word_parts([words for _, words in long_lines])
                    for (at, _), *own in zip(long_lines, parts, signatures.tolist(), strict=True):
                        found[at][-2:] = own
                # Short lines have signature 0, not none, which would turn the others into floats.
                yield pd.DataFrame(found, columns=["doc_id", "line", "n_words", "digest", "ends", "parts", "signature"])

    known = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return known.mapInPandas(
        run, "doc_id BIGINT, line INT, n_words INT, digest BINARY, ends ARRAY<BIGINT>, parts ARRAY<BIGINT>, signature BIGINT"
    )


def _line_texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted lines (digest, doc_id, line, head, tail) with their words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, lines in zip(batch["text"], batch["wanted"], strict=True):
                all_lines = text.encode("utf-8", "replace").split(b"\n")
                for x in lines:
                    # Another text under the same doc_id may lack the line or have a different one.
                    words = b" ".join(b"".join(all_lines[x["line"] : x["line"] + 1]).split())
                    if xxhash.xxh3_128_digest(words) == x["digest"]:
                        found.append((x["digest"], x["doc_id"], x["line"], x["head"], x["tail"], words.decode()))
            yield pd.DataFrame(found, columns=["digest", "doc_id", "line", "head", "tail", "words"])

    per_document = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*wanted.columns)).alias("wanted"))
    joined = documents.select("doc_id", "text").where("text IS NOT NULL").join(broadcast_if_small(per_document), "doc_id")
    return joined.select("text", "wanted").mapInPandas(
        run, "digest BINARY, doc_id BIGINT, line INT, head BOOLEAN, tail BOOLEAN, words STRING"
    )


def _may_be_near(pairs: DataFrame) -> DataFrame:
    """The pairs (line, earlier) whose lengths and signatures near lines can have, as place and earlier."""
    most = F.floor(F.least("line.n_words", "earlier.n_words") / WORDS_PER_EDIT)
    bits = F.bit_count(F.col("line.signature").bitwiseXOR(F.col("earlier.signature")))
    near = pairs.where(F.abs(F.col("line.n_words") - F.col("earlier.n_words")) <= most).where(bits <= 2 * most)
    return near.select(F.col("line.place").alias("place"), F.col("earlier.place").alias("earlier")).distinct()


def _sharing_lines(firsts: DataFrame, stages: Stages) -> DataFrame:
    """Long lines by each part that others have too, with the earliest line that has it and their number."""
    place = F.struct("first.doc_id", "first.line", "digest").alias("place")
    lines = firsts.select(F.explode("parts").alias("part"), F.struct(place, "n_words", "signature").alias("line"))
    shared = stages.keep(lines.groupBy("part").count().where("count > 1"))
    sharing = stages.keep(lines.join(shared, "part"))
    earliest = stages.keep(sharing.groupBy("part").agg(F.min("line").alias("earliest")))
    return stages.keep(sharing.join(earliest, "part").where("line.place != earliest.place"))


def _open_pairs(sharing: DataFrame, near: DataFrame, stages: Stages) -> DataFrame:
    """Pairs behind the earliest line of each part, as far as they may lead to an earlier near line than found."""
    crowded = stages.keep(sharing.where("count > 2"))
    keepers = near.groupBy("digest").agg(F.min(F.struct("doc_id", "line")).alias("keeper"))
    until = F.coalesce("keeper", F.struct("line.place.doc_id", "line.place.line"))
    left = crowded.join(keepers, F.col("line.place.digest") == F.col("digest"), "left").withColumn("until", until)
    left = stages.keep(left.where("until > struct(earliest.place.doc_id, earliest.place.line)").select("part", "line", "until"))
    pairs = left.join(crowded.select("part", F.col("line").alias("earlier")), "part")
    return stages.keep(_may_be_near(pairs.where("struct(earlier.place.doc_id, earlier.place.line) < until")))


def _lines_of(pairs: DataFrame) -> DataFrame:
    """The lines of both sides of the pairs, as `_line_texts` takes them."""
    sides = [pairs.select(f"{side}.*", F.lit(False).alias("head"), F.lit(False).alias("tail")) for side in ("place", "earlier")]
    return sides[0].unionByName(sides[1])


def _near_long_lines(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Long lines near an earlier one: digest, and the doc_id and line of the earlier one."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [(a.split(), b.split()) for a, b in zip(batch["own_words"], batch["earlier_words"], strict=True)]
            near = [within_edits(a, b, min(len(a), len(b)) // WORDS_PER_EDIT) for a, b in both]
            yield batch.loc[near, ["digest", "doc_id", "line"]]

    own = texts.select("digest", F.col("words").alias("own_words"))
    theirs = texts.select(F.col("digest").alias("earlier_digest"), F.col("words").alias("earlier_words"))
    pairs = pairs.select("place.digest", "earlier.doc_id", "earlier.line", F.col("earlier.digest").alias("earlier_digest"))
    both = pairs.join(own, "digest").join(theirs, "earlier_digest").drop("earlier_digest")
    return both.mapInPandas(verify, "digest BINARY, doc_id BIGINT, line INT")


def _near_lines(documents: DataFrame, firsts: DataFrame, stages: Stages) -> DataFrame:
    """Lines near an earlier one: digest, and keeper, the earlier place."""
    ends = firsts.select("digest", "first", F.explode("ends").alias("end"))
    shared = stages.keep(ends.groupBy("end").count().where("count > 1").select("end"))
    is_tail = F.col("end").bitwiseAND(F.lit(1)) == 1
    wanted = ends.join(shared, "end").select("digest", "first.*", (~is_tail).alias("head"), is_tail.alias("tail"))
    sharing = _sharing_lines(firsts, stages)
    long_pairs = stages.keep(_may_be_near(sharing.withColumnRenamed("earliest", "earlier")))
    wanted = wanted.unionByName(_lines_of(long_pairs)).groupBy("digest", "doc_id", "line").agg(F.bool_or("head").alias("head"), F.bool_or("tail").alias("tail"))
    wanted = stages.keep(wanted)
    texts = stages.keep(_line_texts(documents, wanted).dropDuplicates(["digest"]))

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                hashes = [neighbourhood(*line) for line in zip(part["words"], part["head"], part["tail"], strict=True)]
                repeat = [len(h) for h, _ in hashes]
                yield pd.DataFrame(
                    {
                        "hash": np.concatenate([h for h, _ in hashes]),
                        "kind": np.concatenate([k for _, k in hashes]),
                        "doc_id": np.repeat(part["doc_id"].to_numpy(), repeat),
                        "line": np.repeat(part["line"].to_numpy(), repeat),
                    }
                )

    near_long = stages.keep(_near_long_lines(long_pairs, texts))
    open_pairs = _open_pairs(sharing, near_long, stages)
    open_texts = stages.keep(_line_texts(documents, stages.keep(_lines_of(open_pairs).distinct())).dropDuplicates(["digest"]))
    near_long = near_long.unionByName(_near_long_lines(open_pairs, open_texts))
    texts = texts.where("head OR tail")
    # Places are small numbers, which shuffle in far fewer bytes than digests.
    variants = texts.drop("digest").mapInPandas(emit, "hash BIGINT, kind INT, doc_id BIGINT, line INT")
    variants = stages.keep(variants)
    met = stages.keep(variants.groupBy("hash").count().where("count > 1").select("hash"))
    members = variants.join(met, "hash").join(texts.select("doc_id", "line", "digest"), ["doc_id", "line"])
    members = stages.keep(members.select("hash", "kind", "digest", F.struct("doc_id", "line", "digest").alias("place")))
    earliest = members.groupBy("hash", "kind").agg(F.min("place").alias("earlier"))
    # A whole line meets those that equal it without a word; changed lines meet each other.
    partner = F.when(F.col("kind") == WHOLE, SHORTENED).when(F.col("kind") == SHORTENED, WHOLE).otherwise(CHANGED)
    earliest = stages.keep(earliest.withColumn("kind", partner))
    pairs = members.join(earliest, ["hash", "kind"]).where("earlier < place").select("digest", "earlier").distinct()
    own = texts.select("digest", F.col("words").alias("own_words"))
    theirs = texts.select(F.col("digest").alias("earlier_digest"), F.col("words").alias("earlier_words"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [one_word_apart(a, b) for a, b in zip(batch["own_words"], batch["earlier_words"], strict=True)]
            yield batch.loc[near, ["digest", "doc_id", "line"]]

    both = pairs.withColumn("earlier_digest", F.col("earlier.digest")).join(own, "digest").join(theirs, "earlier_digest")
    near = both.select("digest", "earlier.doc_id", "earlier.line", "own_words", "earlier_words").mapInPandas(
        verify, "digest BINARY, doc_id BIGINT, line INT"
    )
    return near.unionByName(near_long).groupBy("digest").agg(F.min(F.struct("doc_id", "line")).alias("keeper"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines to remove: doc_id, line (from 0), and the earlier keep_doc_id, keep_line."""
    stages = Stages(apply_defaults(documents.sparkSession), "lines")
    lines = stages.keep(_lines(documents))
    place = F.struct("doc_id", "line")
    firsts = stages.keep(
        lines.groupBy("digest").agg(
            F.min(place).alias("first"), F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("n_words", "ends", "parts", "signature")]
        )
    )
    near = _near_lines(documents, firsts, stages)
    removed = firsts.join(near, "digest", "left").where("n > 1 OR keeper IS NOT NULL")
    removed = stages.keep(removed.select("digest", "first", "keeper"))
    found = lines.select("digest", place.alias("place")).join(removed, "digest")
    return found.where("keeper IS NOT NULL OR place != first").select(
        "place.*", F.coalesce("keeper", "first").alias("kept")
    ).select("doc_id", "line", F.col("kept.doc_id").alias("keep_doc_id"), F.col("kept.line").alias("keep_line"))


def deduplicate_lines(documents: DataFrame) -> DataFrame:
    """The documents without their repeated lines.

    Returns `document`, a struct of the given columns with the shortened text, and
    beside it n_removed and repeats, the ids of the documents that hold the lines.
    """
    removed = repeated_lines(documents).groupBy("doc_id").agg(
        F.collect_set("line").alias("removed"), F.array_sort(F.collect_set("keep_doc_id")).alias("repeats")
    )
    rows = documents.select(F.struct("*").alias("document"))
    # Split behind the join, so that no text is shuffled twice over.
    joined = rows.join(removed, F.col("document.doc_id") == removed.doc_id, "left").withColumn("lines", F.split("document.text", "\n"))
    staying = F.expr("array_except(sequence(0, size(lines) - 1), removed)")
    joined = joined.select("document", "lines", "repeats", F.size("removed").alias("n"), staying.alias("staying"))
    text = F.array_join(F.expr("transform(staying, i -> lines[i])"), "\n")
    return joined.select(
        F.col("document").withField("text", F.when(F.col("repeats").isNull(), F.col("document.text")).otherwise(text)).alias("document"),
        F.when(F.col("repeats").isNull(), 0).otherwise(F.col("n")).cast("long").alias("n_removed"),
        F.coalesce("repeats", F.array().cast("array<bigint>")).alias("repeats"),
    )


def line_deduplicated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the lines that an earlier one has."""
    documents = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")
    return deduplicate_lines(documents).select("document.doc_id", "document.text", "n_removed", "repeats")
