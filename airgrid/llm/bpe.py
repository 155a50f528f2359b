"""Byte-level BPE encoding and decoding with a backtracking encoder.

The vocabulary comes from a `tokenizers` JSON file with a byte-level BPE model.
A word is encoded in time linear in its length: an Aho-Corasick automaton gives
the longest token at every position, and the encoder takes these greedily as
long as each new token is compatible with the one before it, that is, as long
as the merges of the vocabulary would leave the two side by side. Where it gets
stuck it tries shorter tokens and steps back. The result is the one that the
merges give. Decoding copies each token's bytes from one pool by an offset table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.tables import documents

# How the byte-level model cuts text into words before any merge.
WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
CACHED_WORDS = 300_000
CACHED_WORD_CHARS = 64
NEVER = float("inf")


def vocabulary_file(folder: str | None = None) -> str:
    """Path of the default vocabulary in `folder`, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files.

    Printable characters stand for themselves; the other bytes, in order, take
    the characters from code point 256 on."""
    printable = [b for b in range(256) if chr(b).isprintable() and chr(b) not in " \xa0\xad"]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(vocabulary: dict) -> dict[int, bytes]:
    """Bytes of every token of a parsed vocabulary file, without the added tokens."""
    alphabet = byte_alphabet()
    return {i: bytes(alphabet[c] for c in token) for token, i in vocabulary["model"]["vocab"].items()
            if all(c in alphabet for c in token)}


class BytePairCodec:
    """Encodes and decodes texts with one vocabulary, given as the JSON text of its file."""

    def __init__(self, vocabulary_json: str) -> None:
        vocabulary = json.loads(vocabulary_json)
        tokens = token_bytes(vocabulary)
        self.added = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        tokens |= {i: content.encode() for content, i in self.added.items()}
        self.offsets = np.zeros(max(tokens) + 2, np.int64)
        for i, token in tokens.items():
            self.offsets[i + 1] = len(token)
        self.lengths = self.offsets[1:].tolist()
        self.offsets = self.offsets.cumsum()
        self.pool = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(max(tokens) + 1)), np.uint8)

        ids = vocabulary["model"]["vocab"]
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.rank = [-1] * len(self.lengths)
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(vocabulary["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, merged = (ids[left], ids[right]), ids[left + right]
            self.merge_rank[pair] = rank
            self.rank[merged], self.halves[merged] = rank, pair

        # Only single bytes and results of merges can come out of an encoding.
        usable = {tokens[i].decode("latin-1"): i for i in ids.values() if i in self.halves or self.lengths[i] == 1}
        self.automaton = ahocorasick.Automaton()
        for token, i in usable.items():
            self.automaton.add_word(token, (len(token) - 1, i))
        self.automaton.make_automaton()
        self.shorter = {i: next((usable[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in usable), None)
                        for token, i in usable.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave `left` and `right` as two tokens when they stand side by side.

        Looks back through the pieces that met at the boundary while both were
        being merged, the latest first. Had two of them a merge that came before
        either was merged into something larger, they would have joined."""
        until = NEVER
        while True:
            if self.merge_rank.get((left, right), NEVER) < until:
                return False
            left_rank, right_rank = self.rank[left], self.rank[right]
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                until, left = left_rank, self.halves[left][1]
            else:  # equal merges run from left to right, so one across the boundary would come first
                until, right = right_rank + 1, self.halves[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, which no merge crosses."""
        data = word.encode().decode("latin-1")
        longest = [0] * len(data)
        for end, (back, token) in self.automaton.iter(data):
            longest[end - back] = token
        if self.lengths[longest[0]] == len(data):
            return [longest[0]]
        found: list[int] = []
        dead = bytearray(len(data) + 1)
        at, token = 0, longest[0]
        while True:
            end = at + self.lengths[token]
            if not dead[end] and (not found or self._allowed(found[-1], token)):
                found.append(token)
                if end == len(data):
                    return found
                at, token = end, longest[end]
            elif self.shorter[token] is not None:
                token = self.shorter[token]
            else:  # nothing fits from here on: step back and try a shorter token there
                dead[at] = 1
                token = found.pop()
                at -= self.lengths[token]

    def _allowed(self, left: int, right: int) -> bool:
        allowed = self.pairs.get((left, right))
        if allowed is None:
            if len(self.pairs) >= 4 * CACHED_WORDS:
                self.pairs.clear()
            allowed = self.pairs[left, right] = self.compatible(left, right)
        return allowed

    def _missing(self, words: list[str]) -> dict[str, bytes]:
        """Encodings of the words that the cache lacks; it is emptied once it is full."""
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        rare = {}
        for word in set(words).difference(self.words):
            encoded = np.array(self.encode_word(word), "<i4").tobytes()
            (self.words if len(word) <= CACHED_WORD_CHARS else rare)[word] = encoded
        return rare

    def encode(self, text: str) -> np.ndarray:
        """Token ids of `text`; an added token's text stands for that token."""
        if self.special is None or not any(s in text for s in self.added):
            return self._encode_plain(text)
        parts = [np.array([self.added[p]], "<i4") if p in self.added else self._encode_plain(p)
                 for p in self.special.split(text) if p]
        return np.concatenate(parts)

    def _encode_plain(self, text: str) -> np.ndarray:
        words = WORDS.findall(text)
        try:
            joined = b"".join(map(self.words.__getitem__, words))
        except KeyError:
            rare = self._missing(words)
            joined = b"".join([rare[w] if w in rare else self.words[w] for w in words])
        return np.frombuffer(joined, "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of `ids`; bytes that are not valid UTF-8 become replacement characters."""
        starts, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = lengths.cumsum()
        total = int(ends[-1]) if len(ids) else 0
        places = np.arange(total) + np.repeat(starts - ends + lengths, lengths)
        return self.pool[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(vocabulary_json: str) -> BytePairCodec:
    """One codec per vocabulary and Python worker."""
    return BytePairCodec(vocabulary_json)


def read_vocabulary(path: str | None = None) -> str:
    with open(path or vocabulary_file(), encoding="utf-8") as file:
        return file.read()


def _encode_batches(vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = codec(vocabulary.value)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            ids = [encoder.encode(text.as_py() or "") for text in part.column("text")]
            ends = np.cumsum([0] + [len(i) for i in ids])
            values = pa.array(np.concatenate(ids), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), values).cast(
                    pa.list_(pa.int32()))], ["doc_id", "ids"])


def _decode_batches(vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = codec(vocabulary.value)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = [decoder.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in part.column("ids")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])


def encode(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """doc_id and token ids (`ids`) of every row of `docs` (`doc_id`, `text`).

    A null or empty text has no ids. The text of an added token, such as an
    end-of-text mark, is encoded as that token. Repeated rows stay; other columns
    are ignored; an empty table gives no rows."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda b: _encode_batches(vocabulary, b),
                                                    f"doc_id {id_type}, ids array<int>")


def decode(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """`encoded` (`doc_id`, `ids`) with the decoded `text`; null ids give a null text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(lambda b: _decode_batches(vocabulary, b),
                                                      f"doc_id {id_type}, ids array<int>, text string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document of the folder, with digests of its ids and of the text decoded from them."""
    decoded = decode(encode(documents(spark, folder)))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
