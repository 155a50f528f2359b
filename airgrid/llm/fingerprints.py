"""Document fingerprints that follow the edit distance: Order MinHash.

A text's k-mers are numbered by occurrence, so that repeats count. Each place of
the fingerprint orders all k-mers in its own random way, takes the first few and
hashes them in the order in which they stand in the text. Two texts agree in a
place if they have these k-mers in common and in the same order, so moved text
lowers the likeness as inserted or deleted text does.

The random orders are turns of one circle of hashes: a place starts at its own
point and takes the next k-mers from there. One sort of the hashes serves all
places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.shingles import mix
from airgrid.llm.tables import documents

KMER_BYTES = 8
PLACES = 128
TOGETHER = 2
FIRST_ID = -2**63

_starts = np.sort(np.random.default_rng(8).integers(0, 2**64, PLACES, np.uint64))


def fingerprint(text: str) -> np.ndarray:
    """PLACES 16-bit codes; none for an empty text. A text shorter than a k-mer is one k-mer."""
    data = np.frombuffer(text.encode().ljust(KMER_BYTES, b"\0") if text else b"", np.uint8).astype(np.uint64)
    if not len(data):
        return np.empty(0, np.uint16)
    for width in (1, 2, 4):
        data = data[:-width] | data[width:] << np.uint64(8 * width)
    hashes = mix(data)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    index = np.arange(len(hashes))
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    if not new.all():
        occurrence = (index - np.maximum.accumulate(np.where(new, index, 0))).astype(np.uint64)
        hashes = np.where(new, hashes, mix(hashes + occurrence * np.uint64(0x9E3779B97F4A7C15)))
        again = np.argsort(hashes, kind="stable")
        hashes, order = hashes[again], order[again]
    chosen = (np.searchsorted(hashes, _starts)[:, None] + np.arange(TOGETHER)) % len(hashes)
    in_text = np.take_along_axis(chosen, np.argsort(order[chosen], axis=1), 1)
    codes = np.zeros(PLACES, np.uint64)
    for k in range(TOGETHER):
        codes = mix(codes + hashes[in_text[:, k]])
    return (codes >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 to 1; 1 for equal texts, and 0 between an empty text and any other.

    A place agrees only if all its k-mers do, so the root brings the share of
    agreeing places back to the scale of common text."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return float((a == b).mean() ** (1 / TOGETHER))


def _dealt(heads: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the number of their id range, and the first row of each range once more, behind the range before it."""
    for batch in batches:
        place = batch.column("place").to_numpy()
        part = len(heads) - np.searchsorted(heads[::-1], place)
        part = np.maximum(part - 1, 0) if len(heads) else part
        first = np.flatnonzero(place == heads[part])
        rows = np.concatenate([np.arange(len(place)), first])
        part = np.concatenate([part, (part[first] - 1) % len(heads)])
        taken = batch.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays(
            [*taken.columns, pa.array(part.astype(np.int32)), pa.array(np.arange(len(rows)) >= len(place))],
            [*batch.schema.names, "part", "behind"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results for each row and the one after it in its range; a row behind a range is only looked at."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    before = None
    for batch in batches:
        columns: list[list] = [[] for _ in names]
        rows = zip(*(batch.column(c) for c in ("part", "behind", "doc_id", "text")), strict=True)
        for part, behind, doc_id, text in (tuple(v.as_py() for v in row) for row in rows):
            own = fingerprint(text)
            if before is not None and before[0] == part:
                _, last_id, last_text, last = before
                n = len(last_text)
                edited = last_text[:n - n // 2] + text[:n // 2]
                other = fingerprint(edited)
                for column, value in zip(columns, (
                        last_id, n, hashlib.sha256(edited.encode()).hexdigest(), last.tobytes().hex(),
                        other.tobytes().hex(), likeness(last, other), likeness(last, own)), strict=True):
                    column.append(value)
            before = None if behind else (part, doc_id, text, own)
        kinds = [batch.schema.field("doc_id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of `docs` (`doc_id`, `text`) and of an edited version of its text.

    The last half of the text gives way to the beginning of the next document, by
    descending id; the first follows the last. Columns: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next. A null
    text counts as empty. A null id comes last; rows that repeat an id follow each
    other in the order of their texts. Other columns are ignored; an empty table
    gives no rows.

    Texts are shuffled once, by ranges of ids. Each range also gets the first
    document of the one after it."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("place")
    # A fixed number, or the ids alone would look small enough to Spark for a single range.
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = (docs.select(place).repartitionByRange(n, F.desc("place")).groupBy(F.spark_partition_id().alias("part"))
              .agg(F.max("place").alias("head")))
    # One number for each shuffle partition.
    heads = np.array(sorted((r["head"] for r in ranges.collect()), reverse=True), np.int64)
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place).mapInArrow(
        lambda b: _dealt(heads, b), f"doc_id {id_type}, text string, place long, part int, behind boolean")
    ordered = (dealt.repartitionById(n, "part").sortWithinPartitions("part", "behind", F.desc("place"), "text"))
    return ordered.select("part", "behind", "doc_id", "text").mapInArrow(
        _compared, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
                   "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of the folder and of their edited texts."""
    return fingerprint_edits(documents(spark, folder))
