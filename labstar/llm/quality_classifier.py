"""Quality scores of texts from an additive model with pairwise interactions.

A text is described by a few measures that hold in any language: how long and how varied its
words are, how much of it is capitals, digits, signs or repeated lines. The model gives every measure a
lookup table over its value range, and some pairs of measures a small grid, learned as in an
explainable boosting machine: measure after measure, round after round, a shallow tree is
fitted to what the others leave unexplained and added to that measure's table. Pairs come
last, those that explain most of the rest. A score is then a sum of table entries, looked up for
all texts of a batch at once, and every entry can be read and questioned.

The tables are learned on the driver from at most `TRAINING_ROWS` labelled documents, picked by a
hash of their id; documents whose crc32 of the id leaves 1 modulo 3 are held out and never learned from. Only
the text enters a score.

Defined results: null and empty texts are measured as texts without words; unless labels of both
kinds are known, all scores are equal and lean to the known kind; null labels are ignored, and of repeated
labels for one document the lowest counts; repeated documents get results of their own; an
empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.llm.components import Stages
from labstar.session import apply_defaults

TRAINING_ROWS = 20_000
HELD_OUT = "crc32(cast(cast(doc_id AS STRING) AS BINARY)) % 3 = 1"
# Bins of a measure's own table, and of each side of a grid.
BINS, GRID_BINS = 32, 8
ROUNDS, PAIRS, PAIR_ROUNDS = 150, 8, 40
LEARNING_RATE = 0.1
# Keeps leaves with few rows near zero.
SHRINKAGE = 5.0

BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "shouts": b"!?",
    "signs": b"#$%&*+/<=>@[\\]^_`{|}~",
    "quotes": b"\"'()-",
}
MEASURES = [
    *BYTE_CLASSES, "words", "word_length", "short_words", "longest_word", "distinct_words", "commonest_word",
    "repeated_neighbours", "line_length", "repeated_lines", "words_per_stop",
]
CLASS_OF = np.full(256, len(BYTE_CLASSES))
for _number, _bytes in enumerate(BYTE_CLASSES.values()):
    CLASS_OF[list(_bytes)] = _number


def measures(text: str | None) -> list[float]:
    """The text's measures, in the order of `MEASURES`; shares lie between 0 and 1."""
    content = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    per_class = np.bincount(CLASS_OF, np.bincount(content, minlength=256))[:-1]
    shares = (per_class / max(len(content), 1)).tolist()
    words = (text or "").split()
    n = max(len(words), 1)
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in (text or "").split("\n") if line]
    return [
        *shares,
        np.log1p(len(words)),
        lengths.sum() / n,
        np.count_nonzero(lengths <= 3) / n,
        np.log1p(lengths.max(initial=0)),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        np.log1p(len(words) / max(len(lines), 1)),
        1 - len(set(lines)) / max(len(lines), 1),
        np.log1p(len(words) / (1 + per_class[2] + per_class[3])),
    ]


def measured(documents: DataFrame) -> DataFrame:
    """doc_id and the measures of its text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "measures": [np.array(measures(t), np.float32) for t in batch["text"]]})

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id BIGINT, measures ARRAY<FLOAT>")


def leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + SHRINKAGE)


def best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Where to cut neighbouring bins in two, and how much that explains; 0 if nowhere."""
    left, left_weight = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    right, right_weight = gradient.sum() - left, weight.sum() - left_weight
    gains = left * leaf(left, left_weight) + right * leaf(right, right_weight)
    gains = gains - gradient.sum() * leaf(gradient.sum(), weight.sum())
    return (int(gains.argmax()) + 1, float(gains.max())) if len(gains) and gains.max() > 1e-9 else (0, 0.0)


def tree_over_bins(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """What a tree of at most four leaves predicts for each bin."""
    cuts = {0, len(gradient), best_cut(gradient, weight)[0]}
    for a, b in list(zip(sorted(cuts), sorted(cuts)[1:], strict=False)):
        cuts.add(a + best_cut(gradient[a:b], weight[a:b])[0])
    borders = np.array(sorted(cuts))
    leaves = leaf(np.add.reduceat(gradient, borders[:-1]), np.add.reduceat(weight, borders[:-1]))
    return np.repeat(leaves, np.diff(borders))


def tree_over_grid(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """What a tree predicts that cuts the rows of a grid once and each part's columns once, and how much it explains."""
    row, _ = best_cut(gradient.sum(axis=1), weight.sum(axis=1))
    row = row or len(gradient) // 2
    found, gain = np.zeros_like(gradient), 0.0
    for part in (slice(0, row), slice(row, None)):
        own, own_weight = gradient[part].sum(axis=0), weight[part].sum(axis=0)
        column, _ = best_cut(own, own_weight)
        for side in (slice(0, column), slice(column, None)):
            total, value = own[side].sum(), leaf(own[side].sum(), own_weight[side].sum())
            found[part, side] = value
            gain += total * value
    return found, gain


@dataclass
class AdditiveModel:
    """Tables over single measures and grids over pairs of them; their sum is a log-odds."""

    start: float
    edges: list[np.ndarray]
    grid_edges: list[np.ndarray]
    tables: list[np.ndarray]
    grids: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @staticmethod
    def bins(values: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, column, "right") for e, column in zip(edges, values.T, strict=True)]

    def scores(self, values: np.ndarray) -> np.ndarray:
        own, coarse = self.bins(values, self.edges), self.bins(values, self.grid_edges)
        total = np.full(len(values), self.start)
        for table, at in zip(self.tables, own, strict=True):
            total += table[at]
        for (i, j), grid in self.grids.items():
            total += grid[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def quantile_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Borders of bins with about as many rows each; equal values share a bin."""
    return np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.zeros(0)


def learn(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables of all measures in turn, then the grids of the most telling pairs."""
    edges, grid_edges = ([quantile_edges(column, n) for column in values.T] for n in (BINS, GRID_BINS))
    start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(start, edges, grid_edges, [np.zeros(len(e) + 1) for e in edges])
    if not 0 < labels.sum() < len(labels):
        return model
    own, coarse = model.bins(values, edges), model.bins(values, grid_edges)
    total = np.full(len(labels), start)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for table, at in zip(model.tables, own, strict=True):
            gradient, weight = residuals()
            step = LEARNING_RATE * tree_over_bins(np.bincount(at, gradient, len(table)), np.bincount(at, weight, len(table)))
            table += step
            total += step[at]

    def grid_tree(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        shape = [len(grid_edges[i]) + 1 for i in pair]
        at = coarse[pair[0]] * shape[1] + coarse[pair[1]]
        return tree_over_grid(*[np.bincount(at, part, shape[0] * shape[1]).reshape(shape) for part in residuals()])

    pairs = sorted(combinations(range(len(edges)), 2), key=lambda pair: -grid_tree(pair)[1])[:PAIRS]
    model.grids = {pair: np.zeros([len(grid_edges[i]) + 1 for i in pair]) for pair in pairs}
    for _ in range(PAIR_ROUNDS):
        for (i, j), grid in model.grids.items():
            step = LEARNING_RATE * grid_tree((i, j))[0]
            grid += step
            total += step[coarse[i], coarse[j]]
    return model


def learn_quality(described: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """The model of at most `training_rows` labelled documents that are not held out."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(f"NOT {HELD_OUT}")
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    rows = described.join(F.broadcast(known), "doc_id").groupBy("doc_id", "quality").agg(F.min("measures").alias("measures"))
    rows = rows.orderBy("doc_id").toPandas()
    values = np.stack(rows["measures"]) if len(rows) else np.zeros((0, len(MEASURES)))
    return learn(values.astype(float), rows["quality"].to_numpy(float))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher is better) and predicted."""
    stages = Stages(apply_defaults(documents.sparkSession), "quality")
    described = stages.keep(measured(documents))
    model = learn_quality(described, labels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(np.stack(batch["measures"]).astype(float))})

    scored = described.mapInPandas(run, "doc_id BIGINT, score DOUBLE")
    held_out = F.coalesce(F.expr(HELD_OUT), F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """How good the text of each document is, as people who labelled some of them would say."""
    folder = base.rstrip("/")
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
