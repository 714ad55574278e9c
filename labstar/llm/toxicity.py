"""Toxicity scores that see through disguised words.

Writers hide insults by swapping letters for digits and signs (leetspeak), by
spacing letters out and by repeating them. That is a noisy channel: every disguised
word spans a lattice of the letters it may stand for, accented ones included. A
character language model, counted over the words of all documents in any script, picks the likeliest path through the lattice by
Viterbi decoding, and the restored text is what gets scored. A sign that stands for no letter
is nothing or the end of a word, as in "such-a-m0r0n"; the model decides.

The score is a logistic regression over restored words and their stems: whether they occur
and how densely. Its words and weights are learned from at most `TRAINING_ROWS`
labelled documents, picked by a hash of their id; documents whose crc32 of the id
leaves 0 modulo 5 are held out and never learned from. Only the text enters a score.

Defined results: null and empty texts get the score of a text without any telling
word; if all known labels are equal, every score is that label (0 if there are none);
null labels are ignored and repeated labels count once (toxic if any says so); repeated documents give repeated results; other
columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.llm.components import Stages
from labstar.session import apply_defaults

TRAINING_ROWS = 20_000
# A word counts as it stands and by its first letters, which hold through inflection.
STEM_LETTERS = 5
# How many toxic documents must hold a word that the regression weighs.
LEAST_DOCUMENTS = 3
HELD_OUT = "crc32(cast(cast(doc_id AS STRING) AS BINARY)) % 5 = 0"

# What each sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "*": "abcdefghijklmnopqrstuvwxyz",
}
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "@$!|+") + "…“”‘’«»"
REPEATED = re.compile(r"(.)\1\1")
SPACED = re.compile(r"(?<!\S)(?:[^\s.,_-][ .,_-]){2,}[^\s.,_-](?![^\s.,;:?!])")
TWICE = re.compile(r"([^ .,_-])(?:[ .,_-]\1)+(?![^ .,_-])")
# Readings this many times (as a power of e) less likely than the best so far are given up.
HOPELESS = 15.0
REMEMBERED = 400_000

# Letters that the model sees together, the last one included.
ORDER = 5


class LetterModel:
    """How likely a letter or a word's end (a space) is after the letters before it.

    `keys` are sorted hashes of letter runs and `counts` how often they occur.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, letters: list[str]):
        self.keys, self.counts, self.letters = keys, counts, letters
        self.total = 1.0 + sum(self.count(letter) for letter in {*letters, " "})

    @staticmethod
    def key(run: str) -> int:
        return xxhash.xxh64_intdigest(run.encode("utf-8", "replace")) - (1 << 63)

    def count(self, run: str) -> float:
        key = np.int64(self.key(run))
        at = int(self.keys.searchsorted(key))
        return float(self.counts[at]) if at < len(self.keys) and self.keys[at] == key else 0.0

    def probability(self, before: str, letter: str) -> float:
        """Rare contexts lean on the shorter ones behind them."""
        found = (self.count(letter) + 0.01) / self.total
        for length in range(1, len(before) + 1):
            context = before[-length:]
            found = (self.count(context + letter) + 2 * found) / (self.count(context) + 2)
        return found


def letter_model(documents: DataFrame) -> LetterModel:
    """Counts of letter runs in the words of all documents, in any script.

    Every distinct word is cut once. The table grows with the runs that the corpus holds.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for word, n in zip(batch["word"], batch["n"], strict=True):
                word = f" {word} "
                for end in range(1, len(word) + 1):
                    for start in range(max(0, end - ORDER), end):
                        counts[word[start:end]] += n
            letters = [run if len(run) == 1 and run != " " else None for run in counts]
            yield pd.DataFrame({"key": [LetterModel.key(run) for run in counts], "letter": letters, "n": list(counts.values())})

    words = documents.select(F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("word")).where("word != ''")
    runs = words.groupBy("word").agg(F.count("*").alias("n")).mapInPandas(cut, "key BIGINT, letter STRING, n BIGINT")
    # As Arrow columns, since a Python object for each run would take many times the memory.
    table = runs.groupBy("key").agg(F.max("letter").alias("letter"), F.sum("n").alias("n")).toArrow()
    keys, counts = table["key"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(keys)
    return LetterModel(keys[order], counts[order], sorted(table["letter"].drop_null().to_pylist()))


class Restorer:
    """Finds the words of a text, with disguised words decoded."""

    def __init__(self, model: LetterModel):
        self.model = model
        self.costs: dict[tuple[str, str], float] = {}
        # Per letter, so that longer readings are not worse for their length alone.
        shares = [model.count(letter) / model.total for letter in model.letters]
        self.bonus = -sum(share * math.log(share) for share in shares if share)
        # A sign that stands for a letter may stand for its accented forms too.
        forms: dict[str, str] = {}
        for letter in model.letters:
            plain = unicodedata.normalize("NFD", letter)[0]
            if plain != letter:
                forms[plain] = forms.get(plain, "") + letter
        self.stands_for = {sign: "".join(x + forms.get(x, "") for x in letters) for sign, letters in STANDS_FOR.items()}

    def gain(self, before: str, letter: str) -> float:
        if (before, letter) not in self.costs:
            if len(self.costs) > REMEMBERED:
                self.costs.clear()
            self.costs[before, letter] = math.log(self.model.probability(before, letter))
        return self.costs[before, letter]

    def decode(self, word: str, spaced: bool = False) -> str:
        """The likeliest words behind a disguised word or behind spaced-out letters.

        Each sign that stands for no letter, and each gap between spaced-out letters, is
        either nothing or the end of a word.
        """
        # Per context the score of its best path, and that path as a chain of readings.
        paths: dict[str, tuple[float, tuple]] = {" ": (0.0, ())}
        for sign, run in groupby(word):
            letters = sign if sign.isalpha() else self.stands_for.get(sign, "")
            times = (1, 2) if len(list(run)) > 1 else (1,)
            readings = [x * n for x in letters for n in times] or ["", " "]
            if spaced and len(times) > 1:
                readings += [f"{x} {x}" for x in letters]
            after: dict[str, tuple[float, tuple]] = {}
            for context, (score, chain) in paths.items():
                for reading in readings:
                    before, total = context, score
                    for letter in reading:
                        total += self.gain(before, letter) + self.bonus * (letter != " ")
                        before = " " if letter == " " else (before + letter)[1 - ORDER :]
                    if before not in after or after[before][0] < total:
                        after[before] = (total, (chain, reading))
            least = max(score for score, _ in after.values()) - HOPELESS
            paths = {context: path for context, path in after.items() if path[0] >= least}
        _, chain = max(((score + self.gain(before, " "), chain) for before, (score, chain) in paths.items()), key=lambda x: x[0])
        found = []
        while chain:
            chain, reading = chain
            found.append(reading)
        return "".join(reversed(found))

    def words_of(self, token: str) -> tuple[str, ...]:
        """The words of a lower-case token: a string without white space or spaced-out letters."""
        if SPACED.fullmatch(token):
            return tuple(self.decode(TWICE.sub(r"\1\1", token), spaced=True).split()) if any(map(str.isalpha, token)) else ()
        plain = token.strip(EDGES)
        if plain.isalpha() and not REPEATED.search(plain):
            return (plain,)
        parts = tuple(part for part in re.split(r"[\W\d_]+", plain) if part)
        trimmed = REPEATED.sub(r"\1\1", plain.rstrip("!|+$@"))
        while REPEATED.search(trimmed):
            trimmed = REPEATED.sub(r"\1\1", trimmed)
        if not any(map(str.isalpha, trimmed)):
            return parts
        return (*parts, *self.decode(trimmed).split())

    def tokens(self, text: str | None) -> list[str]:
        """The lower-case tokens of a text, and its runs of spaced-out letters."""
        text = (text or "").lower()
        return text.split() + [run[0] for run in SPACED.finditer(text)]

    def stems(self, token: str) -> tuple[str, ...]:
        """The restored words in a token and their first letters."""
        return tuple({stem for word in self.words_of(token) for stem in (word, word[:STEM_LETTERS])})


def training_rows(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """Text and label of at most `most` labelled documents that are not held out."""
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(f"NOT ({HELD_OUT})")
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def evidence(hits: dict[str, int], n_words: int, place: dict[str, int]) -> dict[int, float]:
    """The regression's inputs: for each telling stem, whether it occurs and how densely."""
    found = {}
    for stem, count in hits.items():
        found[2 * place[stem]] = 1.0
        found[2 * place[stem] + 1] = math.log1p(100 * count / n_words)
    return found


def learn(documents: DataFrame, labels: DataFrame, model: LetterModel) -> tuple[float, dict[str, int], np.ndarray]:
    """The regression's base value, its telling stems with their places, and the weights."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(model)
        for batch in batches:
            tokens = [Counter(restorer.tokens(text)) for text in batch["text"]]
            stems = []
            for counts in tokens:
                found: Counter[str] = Counter()
                for token, n in counts.items():
                    found.update(dict.fromkeys(restorer.stems(token), n))
                stems.append(list(found.items()))
            yield pd.DataFrame({"toxic": batch["toxic"], "n_words": [c.total() for c in tokens], "stems": stems})

    schema = "toxic INT, n_words INT, stems ARRAY<STRUCT<stem: STRING, n: INT>>"
    stages = Stages(documents.sparkSession, "toxicity")
    counted = training_rows(documents, labels).mapInPandas(count, schema)
    rows = stages.keep(counted.withColumn("row", F.monotonically_increasing_id()))
    totals = rows.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    n, toxic = totals.n, totals.toxic or 0
    share = toxic / n if n else 0.0
    if share in (0.0, 1.0):
        return (30.0 if share else -30.0), {}, np.zeros(0)
    counts = rows.select("toxic", F.explode("stems.stem").alias("stem")).groupBy("stem").agg(
        F.sum("toxic").alias("with_toxic"), F.count("*").alias("n")
    )
    excess = (F.col("with_toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    telling = counts.where(F.col("with_toxic") >= min(LEAST_DOCUMENTS, toxic)).withColumn("excess", excess).where("excess > 3")
    place = {row.stem: i for i, row in enumerate(telling.select("stem").orderBy("stem").collect())}
    places = documents.sparkSession.createDataFrame(list(place.items()), "stem STRING, place INT")
    toxic = rows.select("row", "toxic").toArrow().to_pandas().set_index("row")["toxic"].sort_index()
    hits = rows.select("row", "n_words", F.explode("stems").alias("s")).select("row", "n_words", "s.*").join(places, "stem")
    # Numbers only, as the driver holds them all.
    hits = hits.select("row", "place", F.log1p(100 * F.col("n") / F.col("n_words")).cast("float").alias("density")).toArrow()
    row = toxic.index.get_indexer(hits["row"].to_numpy()).astype(np.int32)
    at, density = hits["place"].to_numpy(), hits["density"].to_numpy()
    del hits
    # In one order, so that the sums do not depend on how the rows arrived.
    order = np.lexsort((at, row))
    base, weights = fit(row[order], at[order], density[order], len(place), toxic.to_numpy(np.float64))
    return base, place, weights


def fit(
    row: np.ndarray, place: np.ndarray, density: np.ndarray, n: int, y: np.ndarray, penalty: float = 1e-4, steps: int = 600
) -> tuple[float, np.ndarray]:
    """Logistic regression with non-negative weights and a small absolute penalty.

    Each hit has a row, the place of its stem among `n`, and a density. Weights alternate
    between those of a stem's occurrence and of its density.
    """
    width = 2 * n
    if not len(row):
        return -5.0, np.zeros(width)
    base, weights = float(np.log(y.mean() / (1 - y.mean()))), np.zeros(width)
    slope_base, slopes = 0.0, np.zeros(width)
    for _ in range(steps):
        logits = np.bincount(row, weights[::2][place] + density * weights[1::2][place], len(y)) + base
        error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y
        found = error[row]
        gradient = np.column_stack([np.bincount(place, found, n), np.bincount(place, density * found, n)]).ravel() / len(y)
        # Each weight moves by its own scale, so that rare words are learned as fast.
        slopes += gradient**2
        slope_base += float(error.mean()) ** 2
        weights = np.maximum(weights - 0.3 * (gradient + penalty) / (np.sqrt(slopes) + 1e-8), 0)
        base -= 0.3 * float(error.mean()) / (slope_base**0.5 + 1e-8)
    return base, weights


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score from 0 to 1 and predicted 0 or 1."""
    apply_defaults(documents.sparkSession)
    model = letter_model(documents)
    base, place, weights = learn(documents, labels, model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(model)
        known: dict[str, tuple[str, ...]] = {}

        def score(text: str | None) -> float:
            tokens = restorer.tokens(text)
            if len(known) > REMEMBERED:
                known.clear()
            for token in set(tokens).difference(known):
                known[token] = tuple(stem for stem in restorer.stems(token) if stem in place)
            hits = Counter(stem for stems in map(known.__getitem__, tokens) if stems for stem in stems)
            logit = base + sum(weights[at] * value for at, value in evidence(hits, len(tokens), place).items())
            return 1 / (1 + math.exp(-min(max(logit, -30.0), 30.0)))

        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [score(text) for text in batch["text"]]})

    scored = documents.select("doc_id", "text").mapInPandas(run, "doc_id BIGINT, score DOUBLE")
    return scored.select(
        "doc_id",
        F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic."""
    folder = base.rstrip("/")
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
