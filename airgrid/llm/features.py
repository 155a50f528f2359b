"""Hashed character features of many texts at once, and samples of labelled rows to learn from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_CODES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def gram_counts(texts: list[bytes], size: int, bits: int) -> np.ndarray:
    """How often each text has the runs of `size` bytes, hashed to 2**`bits` columns."""
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint32) + np.uint32(1)
    ends = np.cumsum([len(t) for t in texts])
    n = max(0, len(data) - size + 1)
    codes = np.zeros(n, np.uint32)
    for i in range(size):
        codes += data[i:i + n] * GRAM_CODES[i]
        codes ^= codes >> np.uint32(15)
    columns = (codes * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - bits)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    inside = np.arange(n) + size <= ends[owner[:n]]
    places = (owner[:n] << bits) + columns
    return np.bincount(places[inside], minlength=len(texts) << bits).reshape(len(texts), -1).astype(np.float32)


def unit_rows(x: np.ndarray) -> np.ndarray:
    """`x` with rows of length 1; rows of zeros stay."""
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each value of `label`, or all where there are fewer.

    A row is taken by a hash of its `doc_id`, so the sample is the same on every run."""
    counts = rows.groupBy(label).agg(F.count("*").alias("_rows"))
    chance: Column = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return (rows.join(F.broadcast(counts), label).filter(chance * F.col("_rows") < per_label).drop("_rows"))


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)
