"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Every text gets a SuperMinHash signature: each shingle draws its ranks for all
   places of the signature from one random permutation, a few places at a time,
   and drawing stops once no rank can lower a place any more.
2. Texts with equal shingle sets form a class; one document stands for it.
3. Bands of the signature bring similar texts together. Documents that share a
   band with others, directly or through further ones, form a neighbourhood.
4. Within a neighbourhood all pairs are compared on their full shingle sets. Large
   ones are split into blocks and every two blocks meet in a task of their own.
   A task reports no pairs, only links that join what belongs together.
5. Components of these links are the groups of near-duplicates.

Bands are chosen so that two texts at the similarity asked for miss each other
with a probability of at most one in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.components import connected_components
from airgrid.llm.shingles import mix, shingle_sets, text_batches
from airgrid.llm.tables import documents, rows_near, stage

MISS_RATE = 1e-6
SIGNATURE_PLACES = 360
BLOCK_DOCUMENTS = 1000
SIGNED_AT_ONCE = 1 << 16


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and places in each, for texts `percent` or more similar.

    The longest bands that keep the miss rate within the signature's length."""
    best = (1, 1)
    for rows in range(1, 20):
        hit = (percent / 100) ** rows
        bands = 1 if hit >= 1 else math.ceil(math.log(MISS_RATE) / math.log1p(-hit))
        if bands * rows <= SIGNATURE_PLACES:
            best = (bands, rows)
    return best


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """SuperMinHash signature of every set, one row each; an empty set has the highest value throughout.

    A value is a round number and a random fraction below it. In round j every
    element swaps a random later place of its permutation into place j and offers
    its value there; elements of a set whose values all lie below are done."""
    sizes = [len(s) for s in sets]
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    lowest = np.full((len(sets), places), np.iinfo(np.uint64).max, np.uint64)
    order = np.tile(np.arange(places, dtype=np.uint16), (len(elements), 1)).ravel()
    rows = np.arange(len(elements)) * places
    for j in range(places):
        bits = mix(elements + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        chosen = rows + j + ((bits >> np.uint64(32)) * np.uint64(places - j) >> np.uint64(32)).astype(np.int64)
        place = order[chosen]
        order[chosen] = order[rows + j]
        value = np.uint64(j << 32) | (bits & np.uint64(0xFFFFFFFF))
        np.minimum.at(lowest.ravel(), owner * places + place, value)
        open_sets = lowest.max(1) >= np.uint64((j + 1) << 32)
        still = open_sets[owner]
        if not still.all():
            elements, owner, rows = elements[still], owner[still], rows[still]
        if not len(elements):
            break
    return lowest


def signature_table(sets: list[np.ndarray], places: int) -> np.ndarray:
    """Signatures of `sets`, worked out for SIGNED_AT_ONCE elements at a time.

    An element's values do not depend on its set, so parts of a large set are signed apart and the
    lowest values taken."""
    table = np.full((len(sets), places), np.iinfo(np.uint64).max, np.uint64)
    portion, owners, size = [], [], 0
    parts = [(i, s[k:k + SIGNED_AT_ONCE]) for i, s in enumerate(sets) for k in range(0, len(s), SIGNED_AT_ONCE)]
    for i, part in [*parts, (None, None)]:
        if portion and (i is None or size + len(part) > SIGNED_AT_ONCE):
            np.minimum.at(table, owners, signatures(portion, places))
            portion, owners, size = [], [], 0
        if i is not None:
            portion.append(part)
            owners.append(i)
            size += len(part)
    return table


def _signed(words: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands, rows = banding(percent)
    codes = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    band_codes = mix(np.arange(100, 100 + bands, dtype=np.uint64))
    for batch in batches:
        for part, texts in text_batches(batch):
            sets = shingle_sets(texts, words)
            table = signature_table(sets, bands * rows)
            keys = mix((table.reshape(-1, bands, rows) * codes).sum(2) + band_codes).view(np.int64)
            sums = [np.array([mix(s ^ np.uint64(salt)).sum() for s in sets], np.uint64).view(np.int64) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands), pa.int32()), pa.array(keys.ravel()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _with_sets(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_batches(batch):
            sets = shingle_sets(texts, words)
            ends = np.cumsum([0] + [len(s) for s in sets])
            shingles = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([*part.drop_columns(["text"]).columns, shingles],
                                             [*part.drop_columns(["text"]).schema.names, "shingles"])


def _links(left: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by pairs of a set marked `left` and one that is not.

    If all are marked alike, every pair counts. Common elements are counted by
    looking up each set's elements in an index from elements to sets."""
    sizes = np.array([len(s) for s in sets])
    within = left.all()
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    root = np.arange(len(sets))
    found = []
    for i in np.flatnonzero(left):
        first, last = np.searchsorted(values, sets[i]), np.searchsorted(values, sets[i], "right")
        counts = last - first
        places = np.arange(counts.sum()) + np.repeat(first - counts.cumsum() + counts, counts)
        common = np.bincount(owner[places], minlength=len(sets))
        linked = 100 * common >= percent * (sizes[i] + sizes - common)
        linked[i] = False
        if not within:
            linked &= ~left
        for j in np.flatnonzero(linked & (root != root[i])):
            if root[j] != root[i]:
                found.append((i, j))
                root[root == root[j]] = root[i]
    return found


def _compared(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each meeting of blocks; the rows of a meeting follow each other."""
    ids: list[int] = []
    left: list[bool] = []
    sets: list[np.ndarray] = []
    key = None

    def finish() -> pa.RecordBatch:
        pairs = _links(np.array(left), sets, percent) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([ids[p[k]] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("component", "low", "high", "block", "doc_id")),
                   batch.column("shingles"), strict=True)
        for component, low, high, block, doc_id, shingles in rows:
            if (component, low, high) != key:
                if key is not None:
                    yield finish()
                key, ids, left, sets = (component, low, high), [], [], []
            ids.append(doc_id)
            left.append(block == low)
            sets.append(shingles.values.to_numpy().view(np.uint64))
    if key is not None:
        yield finish()


def _neighbourhoods(classes: DataFrame) -> DataFrame:
    """doc_id and component of all class representatives that share a band with another."""
    keys = classes.select("doc_id", F.explode("bands").alias("key"))
    leads = keys.groupBy("key").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).filter("lead < last")
    edges = keys.join(leads.select("key", "lead"), "key").filter("doc_id <> lead")
    near = stage(connected_components(edges.select(F.col("doc_id").alias("a"), F.col("lead").alias("b"))), "near")
    return near.select(F.col("id").alias("doc_id"), "component").unionByName(
        near.select(F.col("component").alias("doc_id"), "component").distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `docs` (`doc_id`, `text`): doc_id, n_shingles, component_id, kept.

    Two texts are linked if their sets of `words`-word shingles have `percent`
    percent or more of their union in common; component_id is the smallest id
    reachable over links, and kept tells whether it is the document's own. Null
    and blank texts have no shingles and no links. Rows that repeat an id belong
    to one document. Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stage(texts.mapInArrow(lambda b: _signed(words, percent, b), "doc_id long, n_shingles long, set_a long, "
                                    "set_b long, bands array<long>"), "signatures")
    full = signed.filter("n_shingles > 0")
    first = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"))
    classes = full.join(first.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    hoods = stage(_neighbourhoods(classes), "neighbourhoods")
    blocks = hoods.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("n_blocks"))
    members = (hoods.join(blocks, "component")
               .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")))
    sets = rows_near(texts, hoods).join(members, "doc_id").mapInArrow(
        lambda b: _with_sets(words, b), "doc_id long, component long, n_blocks int, block int, shingles array<long>")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    meetings = (sets.select("component", "block", "doc_id", "shingles", other)
                .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")
                .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high"))
    links = meetings.mapInArrow(lambda b: _compared(percent, b), "a long, b long")
    found = connected_components(links).select(F.col("id").alias("class_id"), "component")

    # Staged, so that the join below can split a class that holds many rows.
    groups = stage(first.join(found, "class_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "class_id").alias("component_id")), "groups")
    return (signed.join(groups, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` that stay, one document of each group, with all their columns."""
    gone = near_duplicates(docs, words, percent).filter("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups among all documents of the folder that share 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, folder), words=3, percent=85)
