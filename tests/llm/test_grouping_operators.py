"""Operators that compare documents with each other: de-duplication, near duplicates, packing."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from labstar.llm import embedding_dedup, exact_dedup, line_dedup, packing, simhash_dedup
from labstar.llm.components import Stages, connected_components

DOCUMENT = "doc_id BIGINT, text STRING, source STRING, component BIGINT"


def smallest_reachable(nodes, links):
    """Union of links by hand: each node's smallest reachable node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 7), (7, 200)]
    got = connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT"), Stages(spark, "test"))
    expected = smallest_reachable({n for pair in links for n in pair}, links)
    rows = got.collect()
    assert len(rows) == len(expected)
    assert {r.node: r.component for r in rows} == expected


def test_exact_copies_and_a_digest_collision(spark, tmp_path):
    texts = ["a", "b", "a", None, "", "ab", "ba", "ab", "long " * 20_000]
    spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCUMENT).repartition(3).write.parquet(f"{tmp_path}/d.parquet")
    expected = {i: max(j for j, u in enumerate(texts) if (u or "") == (t or "")) for i, t in enumerate(texts)}
    sizes = {i: sum((u or "") == (t or "") for u in texts) for i, t in enumerate(texts)}
    # A digest that only knows the length makes different texts collide.
    for digest in (exact_dedup.sha256, lambda text: F.length(text).cast("string")):
        rows = exact_dedup.deduplicate_exact(spark, f"{tmp_path}/d.parquet", digest=digest).collect()
        assert {r.doc_id: r.keep_id for r in rows} == expected
        assert {r.doc_id: r.group_size for r in rows} == sizes
        assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_state_continues_with_new_files(spark, tmp_path):
    path, state = f"{tmp_path}/d.parquet", f"{tmp_path}/state"
    for ids in ([(1, "same"), (2, "other")], [(9, "same")]):
        spark.createDataFrame(ids, "doc_id BIGINT, text STRING").write.mode("append").parquet(path)
        rows = {r.doc_id: r.keep_id for r in exact_dedup.deduplicate_exact(spark, path, state).collect()}
    assert rows == {1: 9, 9: 9, 2: 2}


def test_repeated_lines_match_a_comparison_of_all_lines(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(12)]
    lines = [" ".join(rng.choices(words, k=rng.randint(3, 9))) for _ in range(40)]
    for line in lines[:25]:
        parts = line.split()
        at = rng.randrange(len(parts))
        lines.append(" ".join(rng.choice([parts[:at] + parts[at + 1 :], parts[:at] + ["new"] + parts[at:], parts[:at] + ["new"] + parts[at + 1 :]])))
    lines += ["All rights reserved."] * 3 + ["Menu", "Menu", "Menus", " ", " "]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)] + [None, "", lines[0]]
    documents = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)] + [(None, lines[0], "s", 0)], DOCUMENT)
    placed = [(i, k, line) for i, t in enumerate(texts) for k, line in enumerate((t or "").split("\n")) if line.split()]

    def repeats(line, other):
        long_enough = min(len(line.split()), len(other.split())) >= 5
        return line.split() == other.split() or long_enough and line_dedup.one_word_apart(line, other)

    expected = {
        (i, k) for i, k, line in placed if any((j, m) < (i, k) and repeats(line, other) for j, m, other in placed)
    }
    got = line_dedup.deduplicate_lines(documents).select("document.*", "n_removed").collect()
    for row in got:
        gone = {k for i, k in expected if i == row.doc_id}
        text = None if row.doc_id is not None and texts[row.doc_id] is None else lines[0] if row.doc_id is None else texts[row.doc_id]
        left = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
        assert (row.text, row.n_removed) == (left, len(gone))
    assert len(got) == len(texts) + 1


def word_edits(a, b):
    """Word edits between two lines, by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_long_lines_may_differ_in_more_words(spark):
    rng = random.Random(8)
    lines = []
    for n in (39, 40, 41, 60, 106, 200):
        base = [f"w{rng.randrange(3000)}" for _ in range(n)]
        # All begin alike, so many lines meet that are not near.
        base[:15] = [f"start{i}" for i in range(15)]
        lines.append(base)
        for edits in (1, 2, 2, 3, 5, 6, 10, 11):
            copy = list(base)
            for _ in range(edits):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 1)] = [f"new{rng.randrange(9999)}"] * rng.randint(0, 1)
            lines.append(copy)
    rng.shuffle(lines)
    documents = spark.createDataFrame([(i, " ".join(line), "s", 0) for i, line in enumerate(lines)], DOCUMENT)
    kept_by = {r.doc_id: r.keep_doc_id for r in line_dedup.repeated_lines(documents).collect()}

    def near(i, j):
        shorter = min(len(lines[i]), len(lines[j]))
        return word_edits(lines[i], lines[j]) <= max(1, shorter // 20)

    staying = [i for i in range(len(lines)) if i not in kept_by]
    assert all(j < i and near(i, j) for i, j in kept_by.items())
    assert not any(near(i, j) for i in staying for j in staying if j < i)
    assert any(word_edits(lines[i], lines[j]) > 1 for i, j in kept_by.items())


def test_long_lines_of_common_phrases_lose_no_near_line(spark):
    rng = random.Random(3)
    phrases = [[f"p{i}w{k}" for k in range(10)] for i in range(7)]
    lines = [[word for phrase in rng.choices(phrases, k=6) for word in phrase] for _ in range(250)]
    for line in rng.sample(lines[60:], 40):
        copy = list(line)
        for _ in range(rng.randint(1, 4)):
            copy[rng.randrange(60)] = f"new{rng.randrange(9999)}"
        lines.append(copy)
    lines += [[word] * n + ["end"] for n in range(60, 70) for word in ("so", "on")]
    documents = spark.createDataFrame([(i, " ".join(line) + f"\nshort {i}", "s", 0) for i, line in enumerate(lines)], DOCUMENT)
    kept_by = {r.doc_id: r.keep_doc_id for r in line_dedup.repeated_lines(documents).collect()}
    expected = {}
    for i, line in enumerate(lines):
        near = (j for j in range(i) if line_dedup.within_edits(lines[j], line, min(len(lines[j]), len(line)) // 20))
        if (first := next(near, None)) is not None:
            expected[i] = first
    assert kept_by == expected


def test_near_long_lines_share_a_part():
    rng = random.Random(4)
    for _ in range(1500):
        a = [b"%d" % rng.randrange(30) for _ in range(rng.choice([40, 41, 59, 60, 61, 80, 99, 420, 700]))]
        b, edits, replace = list(a), len(a) // 20, rng.random() < 0.5
        for _ in range(edits):
            at = rng.randrange(len(b))
            b[at : at + replace] = [b"%d" % rng.randrange(60)]
        (x, y), signatures = line_dedup.word_parts([a, b])
        assert set(x.tolist()) & set(y.tolist())
        assert ((int(signatures[0]) ^ int(signatures[1])) & (1 << 64) - 1).bit_count() <= 2 * edits


def test_near_copies_are_packed_apart(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(0, f"{text} one", "a", 0), (1, f"{text} two", "b", 0), (2, "another text", "c", 0)]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{tmp_path}/documents.parquet")
    bins = {r.doc_id: r.bin_id for r in packing.packed_documents(spark, str(tmp_path)).collect()}
    assert len(bins) == 3
    assert bins[0] != bins[1]


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(400)]
    texts = [None, "", "One", "one", "two words"]
    for _ in range(12):
        base = rng.choices(words, k=300)
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    prints = [simhash_dedup.fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = smallest_reachable(range(len(texts)), links)
    rows = simhash_dedup.simhash_groups(spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCUMENT)).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == dict(enumerate(prints))
    assert prints[0] == 0


def test_every_close_fingerprint_pair_is_found(spark):
    rng = random.Random(1)
    codes = [rng.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    codes += [code ^ sum(1 << b for b in rng.sample(range(64), k=rng.randint(1, 4))) for code in codes]
    signed = sorted({code - (1 << 64) if code >> 63 else code for code in codes})
    found = simhash_dedup.near_fingerprints(spark.createDataFrame([(c,) for c in signed], "fingerprint BIGINT"))
    got = {frozenset((r.a, r.b)) for r in found.collect()}
    mask = (1 << 64) - 1
    assert got == {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}


def test_embedding_groups_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 20))
    vectors = [c + rng.normal(size=20) * s for c in centres for s in (0, 0, 0.05, 0.2, 0.3, 0.35)]
    rows = [(i, i % 2, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [(n, None, rows[0][2]), (n + 1, 0, None), (n + 2, 0, [0.0] * 20), (n + 3, 0, [float("nan")] * 20), (n + 4, 0, [None] + [1.0] * 19)]
    table = spark.createDataFrame(rows + odd, "vec_id BIGINT, label INT, embedding ARRAY<FLOAT>").withColumn("node", F.lit(1))
    unit = np.array([r[2] for r in rows]) / np.linalg.norm([r[2] for r in rows], axis=1, keepdims=True)
    links = [(i, j) for i in range(n) for j in range(i) if rows[i][1] == rows[j][1] and unit[i] @ unit[j] >= 0.93]
    component = smallest_reachable(range(n + 5), links)
    got = {r.vec_id: r for r in embedding_dedup.embedding_groups(table).collect()}
    assert len(links) > 10
    assert {i: r.component_id for i, r in got.items()} == component
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in pair for pair in links) for i in range(n + 5)}


def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 8)
    rng = np.random.default_rng(4)
    rows = [(i, 1, [float(x) for x in 1 + rng.normal(size=16) * 0.02]) for i in range(60)]
    got = embedding_dedup.embedding_groups(spark.createDataFrame(rows, "vec_id BIGINT, label INT, embedding ARRAY<FLOAT>"))
    assert {(r.n_links, r.component_id) for r in got.collect()} == {(59, 0)}


def test_packing_keeps_every_word_and_every_conflict_apart(spark):
    rng = random.Random(8)
    sizes = [rng.choice([0, 3, 10, 40, 250]) for _ in range(150)]
    rows = [(i, " ".join([f"t{i % 50}"] * n), rng.choice(["hot", "hot", "a", "b", None]), 0) for i, n in enumerate(sizes)]
    documents = spark.createDataFrame([*rows, (999, None, "a", 0)], DOCUMENT)
    packed = packing.pack_documents(documents, capacity=100).collect()
    words, bins = dict.fromkeys([*range(150), 999], 0), {}
    for piece in packed:
        words[piece.doc_id] += piece.n_words
        bins.setdefault(piece.bin_id, []).append(piece)
    assert words == {**dict(enumerate(sizes)), 999: 0}
    sources = {r[0]: r[2] for r in rows} | {999: "a"}
    texts = {r[0]: r[1] for r in rows}
    for pieces in bins.values():
        assert sum(p.n_words for p in pieces) <= 100
        named = [sources[p.doc_id] for p in pieces if sources[p.doc_id]]
        assert len(named) == len(set(named))
        same = [texts[p.doc_id] for p in pieces if p.doc_id in texts]
        assert len(same) == len(set(same))


def test_search_moves_on_to_the_tightest_compatible_bin():
    # 60, 50 and 45 open bins; 35 fits the first best, but shares its source.
    assert packing.pack([60, 55, 52, 35], [0, 1, 2, 0], [-1] * 4, 100) == [0, 1, 2, 1]


@pytest.mark.parametrize("operator", ["lines", "simhash", "packing", "embeddings"])
def test_empty_tables(spark, operator):
    documents = spark.createDataFrame([], DOCUMENT)
    if operator == "lines":
        assert line_dedup.deduplicate_lines(documents).count() == 0
    elif operator == "simhash":
        assert simhash_dedup.simhash_groups(documents).count() == 0
    elif operator == "packing":
        assert packing.pack_documents(documents).count() == 0
    else:
        none = spark.createDataFrame([], "vec_id BIGINT, label INT, embedding ARRAY<FLOAT>")
        assert embedding_dedup.embedding_groups(none).count() == 0


def test_lines_of_different_texts_under_one_id(spark):
    # Made-up texts: the second row of document 1 is shorter than the first.
    rows = [(1, "x\none two three four five six"), (1, "short"), (2, "one two three four five seven")]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = {(row.doc_id, row.text) for row in line_dedup.deduplicate_lines(documents).select("document.*").collect()}
    assert got == {(1, "x\none two three four five six"), (1, "short"), (2, "")}


def test_shared_ends_leave_the_differing_word_open():
    rng = random.Random(5)
    for _ in range(3000):
        a = [rng.choice("pqr") for _ in range(rng.randint(5, 18))]
        b, at = list(a), rng.randrange(len(a))
        b[at : at + 1] = rng.choice([["z"], [], [a[at], "q"]])
        ends = [set(line_dedup.shared_ends([word.encode() for word in line])) for line in (a, b)]
        shared = {key % 2 for key in ends[0] & ends[1]}
        assert shared
        x, y = (
            set(zip(*map(list, line_dedup.neighbourhood(" ".join(line), 0 in shared, 1 in shared)), strict=True)) for line in (a, b)
        )
        partner = {line_dedup.WHOLE: line_dedup.SHORTENED, line_dedup.SHORTENED: line_dedup.WHOLE, line_dedup.CHANGED: line_dedup.CHANGED}
        assert a == b or {(h, partner[k]) for h, k in x} & y
