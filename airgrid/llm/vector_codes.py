"""Vector compression: each vector is cut into parts, and each part is named by the nearest entry of a codebook.

Codebooks start with the vectors of the smallest ids and follow the means of the
parts assigned to them. All of this is done in whole numbers, so the same vectors
give the same codes on any cluster.

The nearest entry is found by equal-average search. Entries are sorted by the sum
of their components. The search starts at the sum of the vector's part and goes
outward on both sides. The squared gap between two sums, over the number of
components, is a lower bound of the squared distance, so a side ends where the
bound exceeds the best distance so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.tables import stage
from airgrid.llm.vectors import as_matrix, embeddings, finite_vectors
from airgrid.operators.sizing import checked_broadcast

# Components are counted in steps of this fraction.
STEPS = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Squared distances of components up to this size add up within 64 bits.
LARGEST = 1 << 26


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `parts` its nearest row of `entries`, the first of equally near ones, and the squared distance."""
    width = parts.shape[1]
    sums, entry_sums = parts.sum(1), entries.sum(1)
    order = np.argsort(entry_sums, kind="stable")
    entry_sums = entry_sums[order]
    above = np.searchsorted(entry_sums, sums)
    choice = order[np.minimum(above, len(order) - 1)]
    best = ((parts - entries[choice]) ** 2).sum(1)
    everyone = np.arange(len(parts))
    sides = [(1, everyone, above), (-1, everyone, above - 1)]
    while sides:
        further = []
        for step, rows, at in sides:
            inside = (at >= 0) & (at < len(order))
            rows, at = rows[inside], at[inside]
            open_ = (entry_sums[at] - sums[rows]) ** 2 <= best[rows] * width
            rows, at = rows[open_], at[open_]
            if not len(rows):
                continue
            entry = order[at]
            distance = ((parts[rows] - entries[entry]) ** 2).sum(1)
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (entry < choice[rows]))
            best[rows[nearer]], choice[rows[nearer]] = distance[nearer], entry[nearer]
            further.append((step, rows, at + step))
        sides = further
    return choice, best


def _steps(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors in whole steps, as (row, part, component)."""
    rows = np.floor(as_matrix(column) * STEPS)
    if rows.size and np.abs(rows).max() > LARGEST:
        raise ValueError(f"a component beyond {LARGEST // STEPS} is too large to compress")
    if rows.shape[1] % parts:
        raise ValueError(f"vectors of {rows.shape[1]} components cannot be cut into {parts} equal parts")
    return rows.astype(np.int64).reshape(len(rows), parts, -1)


def _part_sums(codebooks: np.ndarray) -> Callable:
    """Sums and numbers of the parts nearest to each entry, once for each task."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(codebooks.shape, np.int64)
        counts = np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            rows = _steps(batch.column("embedding"), len(codebooks))
            for part, entries in enumerate(codebooks):
                choice, _ = nearest_entries(rows[:, part], entries)
                np.add.at(totals[part], choice, rows[:, part])
                counts[part] += np.bincount(choice, minlength=len(entries))
        part, entry, place = np.indices(totals.shape).reshape(3, -1).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "part": part, "entry": entry, "place": place, "total": totals.ravel(),
            "parts": np.repeat(counts.ravel(), totals.shape[2])})
    return summed


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of `vectors` (`vec_id`, `embedding`) as whole steps: (part, entry, component).

    There are as many entries as vectors if these are fewer. An entry that no part
    chose stays as it is."""
    vectors = finite_vectors(vectors).select("vec_id", "embedding")
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
    if not len(first):
        return np.empty((parts, 0, 0), np.int64)
    codebooks = np.ascontiguousarray(
        _steps(first.column("embedding").combine_chunks(), parts).transpose(1, 0, 2))
    for _ in range(rounds):
        sums = vectors.select("embedding").mapInArrow(
            _part_sums(codebooks), "part int, entry int, place int, total long, parts long")
        # One row for each component of the codebooks.
        sums = sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts"))
        for r in sums.where("parts > 0").collect():
            codebooks[r["part"], r["entry"], r["place"]] = r["total"] // r["parts"]
    return codebooks


def compress(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The code of every finite row of `vectors` (`vec_id`, `embedding`, `label`).

    Columns: vec_id; label; code, one byte for each part; error, the squared distance
    to the entries, in whole steps. Null vectors and vectors with null or non-finite
    components are left out; rows that repeat an id or a vector have a row each.
    Vectors of different lengths, or with components beyond LARGEST steps, are an error."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _steps(batch.column("embedding"), len(codebooks))
            found = [nearest_entries(rows[:, part], entries) for part, entries in enumerate(codebooks)]
            codes = np.stack([choice for choice, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])
    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return finite_vectors(vectors).select("vec_id", "embedding", "label").mapInArrow(
        encoded, f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long")


def compressed_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of `vectors` by codebooks fitted to them, with the error of each label and a digest of the codebooks.

    Rows without a label have an error in common. An empty table gives no rows."""
    codebooks = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = stage(compress(vectors, codebooks), "vector-codes")
    by_label, _ = checked_broadcast(codes.groupBy("label").agg(F.sum("error").alias("label_error"))
                                    .withColumnRenamed("label", "of_label"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings of the folder."""
    return compressed_vectors(embeddings(spark, folder))
