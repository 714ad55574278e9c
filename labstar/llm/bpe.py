"""BPE encoding and decoding with forced boundaries.

Merges can only join bytes that stand next to each other inside some vocabulary
token. A pair of neighbours that occurs inside no token is therefore a certain
cut: the text falls into fragments there, each fragment is encoded on its own,
and the concatenated ids equal those of the whole text. White space occurs
inside no token, so every text has many such cuts. Fragments repeat a lot, so
each task remembers the ids of the fragments it has seen, up to a fixed number.

Only the vocabulary file's own normalisation, word pattern and merge ranks decide
the ids; special tokens written out in a text get their own id, as the file says.

Defined results: a null or empty text has no tokens and decodes to an empty text;
repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from operator import add

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models

VOCABULARY = "word_bpe_49k.json"
# Fragments that one task remembers before it starts afresh.
REMEMBERED = 400_000
# Python counts these control characters as white space; the vocabulary's pattern does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others
# as the characters from 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = dict(zip([b for b in range(256) if b not in PRINTABLE], range(256, 512), strict=False))


class FragmentCodec:
    """Encodes texts fragment by fragment with the vocabulary file's own rules."""

    def __init__(self, vocabulary_json: str):
        file = json.loads(vocabulary_json)
        vocabulary, suffix = file["model"]["vocab"], file["model"]["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in file["model"]["merges"]]
        rules = Tokenizer.from_str(vocabulary_json)
        self.normalise = rules.normalizer.normalize_str
        self.words = rules.pre_tokenizer.pre_tokenize_str
        split, _ = file["pre_tokenizer"]["pretokenizers"]
        self.word_pattern = regex.compile(split["pattern"]["Regex"])
        # The last fragment of a word carries the word-end mark, the others don't.
        self.ending = models.BPE(vocab=vocabulary, merges=merges, end_of_word_suffix=suffix)
        self.inner = models.BPE(vocab=vocabulary, merges=merges)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        plain = (token.removesuffix(suffix) for token in vocabulary)
        self.joined = {token[i : i + 2] for token in plain for i in range(len(token) - 1)}
        self.known: dict[str, tuple[bytes, str]] = {}

    def cut(self, word: str) -> list[str]:
        """The word's fragments: it is cut between neighbours that no token joins."""
        joins = list(map(self.joined.__contains__, map(add, word, word[1:])))
        if all(joins):
            return [word]
        cuts = [i + 1 for i, joined in enumerate(joins) if not joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]

    def word_bytes(self, part: str) -> list[str]:
        """The words of a text without white space, each byte as its vocabulary character."""
        if SEPARATORS.search(part):
            return [word for word, _ in self.words(self.normalise(part))]
        if part.isascii():
            return self.word_pattern.findall(part.lower())
        words = self.word_pattern.findall(self.normalise(part))
        return [word.encode().decode("latin-1").translate(BYTE_CHARACTERS) for word in words]

    def encode_chunk(self, chunk: str) -> tuple[bytes, str]:
        """Ids and decoded text of a chunk without white space."""
        tokens = []
        for part in self.special_pattern.split(chunk):
            if part in self.special:
                tokens.append((self.special[part], part))
                continue
            for word in self.word_bytes(part):
                *inner, last = self.cut(word)
                for fragment in inner:
                    tokens += [token.as_tuple() for token in self.inner.tokenize(fragment)]
                tokens += [token.as_tuple() for token in self.ending.tokenize(last)]
        return b"".join([t[0].to_bytes(4, "little") for t in tokens]), " ".join([t[1] for t in tokens])

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian unsigned 32-bit integers, and the decoded text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, found = self.known, []
        for chunk in WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split():
            pair = known.get(chunk)
            if pair is None:
                pair = known[chunk] = self.encode_chunk(chunk)
            found.append(pair)
        return b"".join([ids for ids, _ in found]), " ".join([decoded for ids, decoded in found if ids])


def _batches(documents: DataFrame, vocabulary: str, result, schema: str) -> DataFrame:
    """Apply `result` to ids and decoded texts of every document, batch by batch."""
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = FragmentCodec(content)
        for batch in batches:
            coded = [codec.encode(text or "") for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], **result(coded)})

    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id BIGINT, {schema}")


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, token_ids (little-endian unsigned 32-bit integers) and the decoded text."""

    def result(coded):
        return {"token_ids": [ids for ids, _ in coded], "decoded": [text for _, text in coded]}

    return _batches(documents, vocabulary, result, "token_ids BINARY, decoded STRING")


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every document."""

    def result(coded):
        return {
            "n_tokens": [len(ids) // 4 for ids, _ in coded],
            "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids, _ in coded],
            "decoded_sha256": [hashlib.sha256(text.encode()).hexdigest() for _, text in coded],
        }

    return _batches(documents, vocabulary, result, "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING")


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of all documents under the word-level vocabulary in TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")
    return token_digests(documents, os.path.join(folder, VOCABULARY))
