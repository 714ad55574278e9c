"""The whole corpus clean-up on a small corpus. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_cleans_and_packs_a_small_corpus(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(4, 9))) for _ in range(900)]

    def text(n: int = 60) -> str:
        return " ".join(rng.choices(words, k=n))

    notice = "this notice stands at the end of many pages"
    rows = [(i, f"{text()}\n{text()}{' blorgfink' * (i % 5 == 0)}", "s", i % 5 == 0) for i in range(100)]
    copied = rows[1][1] + " " + text(200)
    rows += [
        (101, f"{text()}\n{notice}", "a", False),
        (102, f"{text()}\n{notice}", "b", False),  # loses its last line
        (103, copied.replace("\n", " "), "a", False),
        (104, copied.replace("\n", "  "), "b", False),  # the same words: nothing is left of it
        (105, text(2500), "c", False),  # three sequences
        (106, None, "d", False),
        (None, f"{text()} blorgfink", "e", True),
        (None, "a clean text without an id", "e", False),
    ]
    table = [(i, t, "en", s, len(t or "")) for i, t, s, _ in rows]
    spark.createDataFrame(table, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(toxic)) for i, _, _, toxic in rows if i is not None]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda p: (p.doc_id or 0, p.start_word))
    expected = {i: t for i, t, _, toxic in rows if i is not None and not toxic and i != 104}
    expected[102] = expected[102].removesuffix(f"\n{notice}")
    texts: dict[int | None, str] = {}
    for piece in pieces:
        assert piece.n_words == len(piece.text.split())
        texts[piece.doc_id] = texts.get(piece.doc_id, "") + piece.text
    assert texts.pop(None) == "a clean text without an id"
    assert texts == {i: t or "" for i, t in expected.items()}
    assert [p.n_words for p in pieces if p.doc_id == 105] == [1024, 1024, 452]
    sequences: dict[int, int] = {}
    for piece in pieces:
        sequences[piece.bin_id] = sequences.get(piece.bin_id, 0) + piece.n_words
    assert max(sequences.values()) <= 1024


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id BIGINT, text STRING, source STRING, n_chars BIGINT").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id BIGINT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
