"""Document quality by nearest-neighbour voting among labelled documents.

Documents are vectors of byte-trigram counts and of how often a word follows
itself. A singular value decomposition of the labelled ones gives a latent space
of a few dimensions. Every document is compared there with every labelled
document, as products of blocks, and its nearest neighbours vote with weights
that rise steeply with their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.features import gram_counts, labelled_sample, to_matrix, unit_rows
from airgrid.llm.shingles import text_batches, word_hashes
from airgrid.llm.tables import documents
from airgrid.sources.tables import read_table

BITS = 12
DIMENSIONS = 64
NEIGHBOURS = 15
SHARPNESS = 8
PER_LABEL = 1500


class Voters(NamedTuple):
    """Labelled documents in the latent space, and the way into it."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _features(texts: list[bytes]) -> np.ndarray:
    hashes, ends = word_hashes(texts)
    same = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1])]) if len(hashes) else np.zeros(1, int)
    starts = np.concatenate([[0], ends[:-1]])
    last = len(same) - 1
    repeats = np.where(ends > starts, same[np.clip(ends - 1, 0, last)] - same[np.clip(starts, 0, last)], 0)
    return unit_rows(np.hstack([np.log1p(gram_counts(texts, 3, BITS)), 8 * np.log1p(repeats)[:, None]]).astype(np.float32))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_batches(batch):
            rows = _features(texts)
            ends = np.arange(0, rows.size + 1, rows.shape[1])
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(rows.ravel()))], ["label", "vector"])


def _latent_space(x: np.ndarray, dimensions: int) -> np.ndarray:
    """Directions of the largest singular values of `x`, by power iteration on a random start."""
    width = min(dimensions + 10, *x.shape)
    basis = np.random.default_rng(0).standard_normal((x.shape[1], width)).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    return (basis @ np.linalg.svd(x @ basis, full_matrices=False)[2].T)[:, :dimensions]


def learn_voters(labelled: DataFrame, per_label: int = PER_LABEL) -> Voters | None:
    """Voters from a sample of about `per_label` rows of each label of `labelled` (`doc_id`, `text`, `label`).

    Rows without a label are skipped; without any labelled row there are no voters."""
    rows = labelled_sample(labelled.filter("label is not null"), "label", per_label)
    found = rows.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        _feature_rows, "label int, vector array<float>").toArrow()
    if not len(found):
        return None
    x = to_matrix(found["vector"])
    rarity = (np.log((1 + len(x)) / (1 + (x > 0).sum(0))) + 1).astype(np.float32)
    x = unit_rows(x * rarity)
    projection = _latent_space(x, DIMENSIONS)
    return Voters(rarity, projection, unit_rows(x @ projection), found["label"].to_numpy().astype(np.float32))


def vote(voters: Voters, texts: list[bytes]) -> np.ndarray:
    """Share of the vote for label 1; a text unlike all voters gets their mean label."""
    own = unit_rows(_features(texts) * voters.rarity) @ voters.projection
    alike = unit_rows(own) @ voters.vectors.T
    n = min(NEIGHBOURS, alike.shape[1])
    nearest = np.argpartition(-alike, n - 1, axis=1)[:, :n]
    weights = np.maximum(np.take_along_axis(alike, nearest, 1), 0).astype(np.float64) ** SHARPNESS
    total = weights.sum(1)
    share = (weights * voters.labels[nearest]).sum(1) / np.maximum(total, 1e-300)
    return np.clip(np.where(total > 1e-12, share, voters.labels.mean()), 0, 1)


def _scored(voters, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_batches(batch):
            score = np.full(len(texts), 0.5) if voters.value is None else vote(voters.value, texts)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])


def score_quality(docs: DataFrame, voters: Voters | None) -> DataFrame:
    """doc_id and `score`, from 0 to 1, of every row of `docs` (`doc_id`, `text`).

    A null text counts as empty. Without voters every score is 0.5. Other columns are
    ignored; repeated rows get equal scores; an empty table gives no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda b: _scored(shared, b), f"doc_id {id_type}, score double")


def held_out(of: int, remainder: int):
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder


def folder_voters(spark: SparkSession, folder: str) -> Voters | None:
    """Voters from the folder's quality labels, without the held-out third.

    Labels are sampled before they meet the texts, so that their table is small enough to broadcast."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    some = labelled_sample(labels.filter(~held_out(3, 1) & F.col("label").isNotNull()), "label", PER_LABEL)
    return learn_voters(documents(spark, folder).join(F.broadcast(some), "doc_id"))


def drop_low_quality(docs: DataFrame, voters: Voters | None) -> DataFrame:
    """The rows of `docs` that score 0.5 or more, with all their columns. Without voters all stay."""
    if voters is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_batches(batch):
                yield part.filter(pa.array(vote(shared.value, texts) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of all documents of the folder."""
    scores = score_quality(documents(spark, folder), folder_voters(spark, folder))
    return scores.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
