"""Alignment of two tokenizers over a corpus: which token of one covers which token of the other.

Every text is encoded twice, by a byte-level BPE vocabulary (A) and by a SentencePiece model
(B). Tokens are byte ranges of the same text, so they can be laid over each other: places where a token
of both ends cut the text into groups, and an A and a B token are linked where their ranges
overlap. How often two token ids are linked in the whole corpus says how well one stands for the other, as
needed to carry embeddings or teacher predictions from one vocabulary to the other.

Copies are common in a corpus, so texts are de-duplicated exactly first: they are shuffled by their full
text, and each different text is encoded and aligned once, in whole blocks of texts with NumPy.
Its links count as often as the text occurs, and its measures are joined to all of its documents.

Measures need the corpus-wide count of every link. The counts of the commonest id pairs, at most
`COMMON_PAIRS`, are sent to all tasks; the links of all other pairs meet their counts in a join.

Defined results: a text that is null or empty, or that either tokenizer does not give back
byte for byte, has no tokens, so its measures are 0 and its digest is empty; strings of special tokens are plain text; rows
that repeat a doc_id get a result each; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.llm.bpe import BYTE_CHARACTERS
from labstar.llm.components import Stages
from labstar.session import apply_defaults

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Id pairs whose counts every task holds in memory, at 16 bytes each.
COMMON_PAIRS = 1 << 20
# Characters of the texts that are aligned together; a longer text is aligned alone.
BLOCK_CHARACTERS = 250_000
# How byte-level vocabularies of this kind split a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


@dataclass
class Vocabularies:
    """Both tokenizers, and the bytes of each of their tokens by id."""

    byte_vocabulary: str
    piece_model: bytes

    def __post_init__(self):
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)
        file = json.loads(self.byte_vocabulary)
        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        ids = file["model"]["vocab"] | special
        to_byte = {character: chr(byte) for byte, character in BYTE_CHARACTERS.items()}
        self.a_bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.a_bytes[i] = token.translate(to_byte).encode("latin-1", "replace")
        merged = [ids["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in file["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level vocabulary must be in the order of its merges")
        ranks = {self.a_bytes[i]: i for token, i in ids.items() if token not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b_bytes = [self.piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_lengths = np.array([len(token) for token in self.a_bytes])
        self.b_lengths = np.array([len(token) for token in self.b_bytes])
        # Ids in decimal, followed by what comes behind them in a group: another id, the other side, another group.
        self.spelled = [f"{i}{end}" for end in ",|;" for i in range(self.size)]

    @staticmethod
    def piece_bytes(piece: str) -> bytes:
        if byte := re.fullmatch("<0x([0-9A-F]{2})>", piece):
            return bytes([int(byte[1], 16)])
        return piece.replace("▁", " ").encode()

    @property
    def size(self) -> int:
        """More than every id of either side."""
        return max(len(self.a_bytes), len(self.b_bytes))

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Ids of both sides for each text, or None if one of them does not give the text back."""
        for text in texts:
            whole, a, b = f" {text}".encode(), self.a.encode_ordinary(f" {text}"), self.b.encode(text)
            same = b"".join([self.a_bytes[i] for i in a]) == whole == b"".join([self.b_bytes[i] for i in b])
            yield (a, b) if same else None


def align(both: list[tuple[list[int], list[int]]], words: Vocabularies) -> tuple[pd.DataFrame, list[np.ndarray]]:
    """Measures and links (A id * size + B id) of texts that have tokens, laid end to end."""
    n_a, n_b = (np.array([len(ids[side]) for ids in both]) for side in (0, 1))
    a, b = (np.fromiter(chain.from_iterable(ids[side] for ids in both), np.int64) for side in (0, 1))
    a_ends, b_ends = np.cumsum(words.a_lengths[a]), np.cumsum(words.b_lengths[b])
    text_ends = a_ends[np.cumsum(n_a) - 1]
    # For every place in the texts, whether a token ends there.
    a_stops, b_stops = (np.zeros(a_ends[-1] + 1, bool) for _ in range(2))
    a_stops[a_ends], b_stops[b_ends] = True, True
    a_before, b_before = np.cumsum(a_stops) - a_stops, np.cumsum(b_stops) - b_stops
    # Two tokens overlap in one stretch between neighbouring ends, so each stretch is one link.
    ends, borders = np.flatnonzero(a_stops | b_stops), np.flatnonzero(a_stops & b_stops)
    links = a[a_before[ends]] * words.size + b[b_before[ends]]
    n_links = np.diff(np.searchsorted(ends, text_ends, "right"), prepend=0)
    n_groups = np.diff(np.searchsorted(borders, text_ends, "right"), prepend=0)
    # A group lists its A ids, then its B ids, behind those of all groups before it.
    a_last, b_last = b_stops[a_ends], a_stops[b_ends]
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    b_earlier = np.append(0, b_before[borders] + 1)
    spelled = np.empty(len(a) + len(b), np.int64)
    spelled[np.arange(len(a)) + b_earlier[a_group]] = a + a_last * words.size
    spelled[np.arange(len(b)) + a_before[borders][b_group] + 1] = b + 2 * b_last * words.size
    spelled = spelled.tolist()
    digests, start = [], 0
    for end in np.cumsum(n_a + n_b).tolist():
        groups = "".join([words.spelled[code] for code in spelled[start:end]])
        digests.append(hashlib.sha256(groups[:-1].encode()).hexdigest())
        start = end
    measures = pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": digests})
    return measures, np.split(links, np.cumsum(n_links)[:-1])


def _aligned_texts(distinct: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """Each different text (text, copies, digest) aligned: its measures, and its links as bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Vocabularies(byte_vocabulary, piece_model)
        for batch in batches:
            blocks = batch["text"].str.len().cumsum() // BLOCK_CHARACTERS
            for _, rows in batch.groupby(blocks, sort=False):
                both = list(words.encode(rows["text"].tolist()))
                has_tokens = [ids is not None for ids in both]
                if any(has_tokens):
                    measures, links = align([ids for ids in both if ids], words)
                    # Ids of both sides fit into eight bytes together, mostly into four.
                    narrow = np.min_scalar_type(words.size**2)
                    found = rows.loc[has_tokens, ["digest", "copies"]].reset_index(drop=True)
                    yield found.join(measures).assign(links=[part.astype(narrow).tobytes() for part in links], width=narrow.itemsize)

    schema = ", ".join(["digest BINARY, copies BIGINT", *[f"{m} BIGINT" for m in MEASURES], "groups_sha256 STRING, links BINARY, width INT"])
    return distinct.mapInPandas(run, schema)


def _read_links(links: bytes, width: int) -> np.ndarray:
    return np.frombuffer(links, f"<u{width}").astype(np.int64)


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each id pair."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [_read_links(*row) for row in zip(batch["links"], batch["width"], strict=True)]
            if parts:
                pairs, at = np.unique(np.concatenate(parts), return_inverse=True)
                weights = np.repeat(batch["copies"].to_numpy(), [len(part) for part in parts])
                yield pd.DataFrame({"pair": pairs, "n": np.bincount(at, weights).astype(np.int64)})

    counted = aligned.select("links", "width", "copies").mapInPandas(run, "pair BIGINT, n BIGINT")
    return counted.groupBy("pair").agg(F.sum("n").alias("n"))


def _common(counts: DataFrame, most: int) -> tuple[pd.DataFrame, int]:
    """The pairs that occur most, at most `most` of them, and the count above which they begin."""
    # Counts of one size class, an eighth of a doubling, go together.
    size_class = F.floor(8 * F.log2("n")).cast("int")
    classes = counts.groupBy(size_class.alias("size")).agg(F.count("*").alias("pairs"), F.max("n").alias("n")).orderBy(F.desc("size"))
    above, total = 0, 0
    for row in classes.collect():
        total += row.pairs
        if total > most:
            above = row.n
            break
    return counts.where(F.col("n") > above).orderBy("pair").toPandas(), above


def _counted_links(aligned: DataFrame, counts: DataFrame, most: int) -> DataFrame:
    """Per text digest: n_best, its links that are their B id's commonest, and count_sum over all links."""
    common, above = _common(counts, most)
    columns = (common["pair"].to_numpy(), common["n"].to_numpy(), common["best"].to_numpy())
    shared = aligned.sparkSession.sparkContext.broadcast(columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, n, best = shared.value
        for batch in batches:
            rows = []
            for digest, links, width in batch.itertuples(index=False):
                links = _read_links(links, width)
                at = np.minimum(np.searchsorted(pairs, links), max(len(pairs) - 1, 0))
                known = pairs[at] == links if len(pairs) else np.zeros(len(links), bool)
                at, rare = at[known], links[~known]
                rows.append((digest, int(best[at].sum()), int(n[at].sum()), rare))
            yield pd.DataFrame(rows, columns=["digest", "n_best", "count_sum", "rare"])

    looked_up = aligned.select("digest", "links", "width").mapInPandas(
        run, "digest BINARY, n_best BIGINT, count_sum BIGINT, rare ARRAY<BIGINT>"
    )
    rare = looked_up.select("digest", F.explode("rare").alias("pair")).groupBy("digest", "pair").agg(F.count("*").alias("times"))
    rare = rare.join(counts.where(F.col("n") <= above), "pair").select(
        "digest", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("n") * F.col("times")).alias("count_sum")
    )
    both = looked_up.drop("rare").unionByName(rare)
    return both.groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def align_tokenizers(
    documents: DataFrame, byte_vocabulary: str, piece_model: str, common_pairs: int = COMMON_PAIRS
) -> tuple[DataFrame, DataFrame]:
    """Measures of every document, and the alignment of both vocabularies.

    The first table has doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    count is the highest of their B id), count_sum and groups_sha256. The second has a_id, b_id, n
    (links of the corpus that hold both) and best, whether no other A id has more with that B id.
    """
    stages = Stages(apply_defaults(documents.sparkSession), "alignment")
    with open(byte_vocabulary, encoding="utf-8") as file, open(piece_model, "rb") as model:
        files = file.read(), model.read()
    size = Vocabularies(*files).size
    texts = documents.where("text IS NOT NULL AND text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stages.keep(_aligned_texts(texts.select("text", "copies", _digest(F.col("text")).alias("digest")), *files))
    counts = stages.keep(_pair_counts(aligned))
    b_id = F.col("pair") % size
    # One row for each id of the B vocabulary.
    highest = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("highest"))
    counts = counts.withColumn("b_id", b_id).join(F.broadcast(highest), "b_id")
    counts = stages.keep(counts.select("pair", "n", "b_id", (F.col("n") == F.col("highest")).alias("best")))
    measured = aligned.select("digest", *MEASURES, "groups_sha256").join(_counted_links(aligned, counts, common_pairs), "digest")
    # Both sides of the last join are stored rows, so a text that very many documents share can be split.
    measured = stages.keep(measured)
    rows = stages.keep(documents.select("doc_id", _digest(F.col("text")).alias("digest")))
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in (*MEASURES, "n_best", "count_sum")]
    per_document = rows.join(measured, "digest", "left").select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
    return per_document, counts.select(F.floor(F.col("pair") / size).alias("a_id"), "b_id", "n", "best")


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """How the two public vocabularies in TOKENIZER_DIR align on each document."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")
    return align_tokenizers(documents, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_MODEL))[0]
