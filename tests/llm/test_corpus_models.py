"""Operators that learn from the whole corpus: resampling, tokenizer alignment, quality.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from labstar.llm import importance_resampling, quality_classifier, token_alignment

DOCUMENT = "doc_id BIGINT, text STRING, weight STRING, score INT, pair INT, digest INT"

TEXTS = [
    None,
    "",
    " \n ",
    "One two, ONE two; one-two",
    "Ünïcode İs 日本語 and 12345 <|endoftext|> <s> now",
    "a\x00b ▁ c",
    "double  spaces and\ttabs",
    "long word " + "x" * 5_000,
    "the cat sat on the mat and looked at the other cat on the other mat for a very long time indeed " * 300,
    *[f"document {i} tells of the cat that sat on mat {i % 7} with {i * i} friends and then went home again to sleep well" for i in range(40)],
    "One two, ONE two; one-two",
]


@pytest.fixture(scope="module")
def documents(spark):
    # Other columns have names that the operators use themselves.
    rows = [(i, text, "w", 1, 2, 3) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], DOCUMENT).repartition(3)


def word_runs(text: str | None) -> tuple[int, list[bytes]]:
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return len(words), [*words, *map(b" ".join, zip(words, words[1:], strict=False))]


def test_resampling_equals_a_plain_computation(documents, spark):
    target = ["the cat sat on the mat", None, "friends of the cat"]
    texts = dict(enumerate(TEXTS)) | {len(TEXTS): TEXTS[-1]}
    own, wanted = (Counter(zlib.crc32(run) % 50 for text in group for run in word_runs(text)[1]) for group in (texts.values(), target))
    sums = sum(own.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[i] + 1) * (sums[0] + 50) / ((own[i] + 1) * (sums[1] + 50)))) for i in range(50)]
    expected = []
    for i, text in texts.items():
        i = min(i, len(TEXTS) - 1)
        n, runs = word_runs(text)
        weight = sum(gain[zlib.crc32(run) % 50] for run in runs) // max(len(runs), 1)
        uniform = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append([i, n, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None])
    able = sorted((row for row in expected if row[1] >= 10), key=lambda row: (-row[4], row[0]))
    for rank, row in enumerate(able[: len(able) * 40 // 100]):
        row[5] = rank + 1
    found = importance_resampling.resampled(
        documents, spark.createDataFrame([(t,) for t in target], "text STRING"), percent=40, least_words=10, buckets=50
    )
    assert sorted(map(list, found.collect())) == sorted(expected)


def test_ngrams_with_one_hash_keep_slots_of_their_own():
    words = [b"alpha", b"alphb", b"a", b"alpha", b"a-very-long-one-1", b"a-very-long-one-2", b"a"]
    joined = np.frombuffer(b" ".join(words) + b" " * 8, np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = ends - [len(w) for w in words]
    table = importance_resampling.intern(joined, starts, ends, 1000, digest=lambda _: 7)
    slots = table.slots.tolist()
    assert slots[0] == slots[3] and slots[2] == slots[6] and len(set(slots)) == 5
    assert [table.counts[s] for s in slots] == [2, 1, 2, 2, 1, 1, 2]
    assert [table.buckets[s] for s in slots] == [zlib.crc32(w) % 1000 for w in words]


def test_ngrams_across_blocks_count_once(monkeypatch):
    text = " ".join(f"w{i % 13}" for i in range(100)).encode()
    data, borders = np.frombuffer(text, np.uint8), np.array([0, 40, 40, len(text)])

    def totals() -> tuple[list[int], list[int]]:
        tables = list(importance_resampling.ngram_tables(data, borders, 64))
        buckets = sum(np.bincount(t.buckets, t.counts, 64) for t, _ in tables)
        return buckets.tolist(), sum(np.bincount(texts, minlength=3) for _, texts in tables).tolist()

    whole = totals()
    monkeypatch.setattr(importance_resampling, "BLOCK_WORDS", 7)
    assert totals() == whole


def overlaps(a: list[bytes], b: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
    """Numbers of overlapping tokens, and the places where both sides end a token, by comparing all ranges."""
    a_ends, b_ends = np.cumsum([len(t) for t in a]).tolist(), np.cumsum([len(t) for t in b]).tolist()
    links = [
        (i, j)
        for i, x in enumerate(a_ends)
        for j, y in enumerate(b_ends)
        if max(x - len(a[i]), y - len(b[j])) < min(x, y)
    ]
    return links, set(a_ends) & set(b_ends)


@pytest.mark.parametrize("common_pairs", [0, 40, 1 << 20])
def test_alignment_equals_comparing_all_tokens(documents, common_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, token_alignment.BYTE_VOCABULARY), os.path.join(folder, token_alignment.PIECE_MODEL)
    documents = documents.where("length(text) < 1000 OR text IS NULL")
    a_side, b_side = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_side.encode_special_tokens = True
    aligned = {}
    for row in documents.collect():
        text = " " + (row.text or "")
        a = a_side.encode(text, add_special_tokens=False)
        b = b_side.encode(text[1:])
        # The library's own offsets are in characters, so bytes are only compared for plain texts.
        pieces = [b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not row.text or not text.isascii() or b"".join(pieces) != text.encode():
            continue
        links, borders = overlaps([text[s:e].encode() for s, e in a.offsets], pieces)
        aligned.setdefault(row.doc_id, []).append((len(a.ids), len(b), len(borders), [(a.ids[i], b[j]) for i, j in links]))
    measures, pairs = token_alignment.align_tokenizers(documents, *paths, common_pairs=common_pairs)
    found = {row.doc_id: row for row in measures.collect()}
    counts = {(row.a_id, row.b_id): row.n for row in pairs.collect()}
    highest = {}
    for (_, b_id), n in counts.items():
        highest[b_id] = max(highest.get(b_id, 0), n)
    assert measures.count() == documents.count() and len(aligned) > 40
    for doc_id, ((n_a, n_b, n_groups, links), *_) in aligned.items():
        row = found[doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, n_groups, len(links))
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
    # The last text occurs three times, under two ids.
    first = aligned[3][0][3]
    assert counts[first[0]] >= 3 and found[3].groups_sha256 == found[len(TEXTS) - 1].groups_sha256
    for doc_id in (0, 1, 5):
        assert (found[doc_id].n_a, found[doc_id].n_links, found[doc_id].groups_sha256) == (0, 0, "")
    # Every link of the corpus is counted, those of texts outside ASCII too.
    assert sum(counts.values()) == sum(row.n_links for row in measures.collect())


def made_up_text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 80))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 30)])


def test_quality_of_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, made_up_text(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    documents = spark.createDataFrame([r[:2] for r in rows] + [(600, None), (601, ""), (None, "x " * 90_000)], "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(3, None), (9_999, 1)], "doc_id BIGINT, quality INT")
    documents = documents.selectExpr("*", "0 AS score", "'q' AS quality", "1 AS measures")
    found = quality_classifier.score_quality(documents, labels).collect()
    assert len(found) == 603 and all(0 <= row.score <= 1 for row in found)
    held_out = [row for row in found if row.held_out and row.doc_id < 600]
    assert {row.doc_id for row in held_out} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1}
    right = sum(row.predicted == rows[row.doc_id][2] for row in held_out)
    assert right >= 0.97 * len(held_out)


def test_pairs_of_measures_explain_what_single_ones_cannot():
    values = np.random.default_rng(1).random((2000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality_classifier.learn(values, labels)
    assert (0, 1) in model.grids
    assert ((model.scores(values) > 0.5) == labels).mean() > 0.95


def test_empty_tables(documents, spark):
    none, labels = documents.limit(0), spark.createDataFrame([], "doc_id BIGINT, quality INT")
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, token_alignment.BYTE_VOCABULARY), os.path.join(folder, token_alignment.PIECE_MODEL)
    assert importance_resampling.resampled(none, none).isEmpty()
    assert token_alignment.align_tokenizers(none, *paths)[0].isEmpty()
    assert quality_classifier.score_quality(none, labels).isEmpty()
    unlabelled = quality_classifier.score_quality(documents, labels).collect()
    assert {row.score for row in unlabelled} == {0.5}
    assert importance_resampling.resampled(documents, none).where("rank IS NOT NULL").count() > 0
