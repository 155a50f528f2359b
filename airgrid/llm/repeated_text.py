"""Removal of long passages that occur more than once, anywhere in a corpus.

A byte goes if it lies in a run of LENGTH bytes that also starts somewhere else.
Sorting every suffix of a corpus would multiply its size, so only suffixes at
anchors are sorted. An anchor is where the hash of the next HEAD bytes is lowest
among its neighbours; every run of LENGTH bytes holds one, and equal runs hold it
in the same place. The bytes that such runs can reach are the anchor's surroundings.

1. One pass reads the anchors of all texts. Equal texts are represented by one.
2. Anchors whose HEAD bytes occur once cannot lie in a repeated run and drop out.
3. Surroundings that occur more than once repeat as a whole. One of each kind is
   kept to be compared with others of the same head.
4. The suffixes there, with the bytes before them, are range-partitioned by their
   leading bytes between sampled splitters and sorted in each partition, so that
   suffixes with an equal head meet and their runs are compared.
5. Where more than HEAD_SUFFIXES different surroundings share a head, no task could
   hold them all. Spark counts their runs instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.shingles import mix
from airgrid.llm.tables import documents, rows_near, stage

LENGTH = 200
HEAD = 100
STARTS = LENGTH - HEAD + 1
# Different surroundings of one head that a task compares: 3.3 million runs, about 150 MB.
HEAD_SUFFIXES = 1 << 15
COMPARED_AT_ONCE = 2000

BASE = 0x9E3779B97F4A7C15
_codes = np.random.default_rng(200).integers(1, 2**64, 256, np.uint64)


def _count_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


INVERSE = pow(BASE, -1, 2**64)
_ready_powers = {base: _count_powers(base, 1 << 16) for base in (BASE, INVERSE)}


def _powers(base: int, n: int) -> np.ndarray:
    return _ready_powers[base][:n] if n <= 1 << 16 else _count_powers(base, n)


def _running_sums(data: np.ndarray) -> np.ndarray:
    """Sums of the coded bytes before every place along the last axis; a run's hash is a difference of two."""
    n = data.shape[-1]
    sums = np.zeros((*data.shape[:-1], n + 1), np.uint64)
    np.cumsum(_codes[data] * _powers(BASE, n), axis=-1, out=sums[..., 1:])
    return sums


def _run_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` bytes along the last axis."""
    return mix((sums[..., length:] - sums[..., :-length]) * _powers(INVERSE, sums.shape[-1] - length))


def _window(x: np.ndarray, width: int, lowest: np.ufunc, fill: int) -> np.ndarray:
    """Lowest (or highest) value of every window of `width`, from running values within blocks."""
    blocks = np.full(-(-len(x) // width) * width, fill, x.dtype)
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = lowest.accumulate(blocks, axis=1).ravel()
    behind = lowest.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return lowest(behind[:n], ahead[width - 1:width - 1 + n])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the heads and of the surroundings of `text`'s anchors, and their places; none below LENGTH bytes."""
    n = len(text)
    if n < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = _running_sums(np.frombuffer(text, np.uint8))
    heads = _run_hashes(sums, HEAD)
    low = _window(heads, STARTS, np.minimum, 2**64 - 1)
    around = np.concatenate([np.zeros(STARTS - 1, np.uint64), low, np.zeros(STARTS - 1, np.uint64)])
    places = np.flatnonzero(_window(around, STARTS, np.maximum, 0) == heads)
    first, last = np.maximum(places - STARTS + 1, 0), np.minimum(places + LENGTH, n)
    shape = ((places - first) * 2 * LENGTH + last - first).astype(np.uint64)
    return heads[places], mix((sums[last] - sums[first]) * _powers(INVERSE, n)[first]) ^ mix(shape), places


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0] + [len(v) for v in values])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values)).cast(kind))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]
            found = [anchors(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                 _lists([h.view(np.int64) for h, _, _ in found], pa.int64()),
                 _lists([c.view(np.int64) for _, c, _ in found], pa.int64()),
                 _lists([p for _, _, p in found], pa.int32())],
                ["doc_id", "n_bytes", "text_sha256", "heads", "surroundings", "places"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffix at every anchor, up to LENGTH bytes, with the bytes before it that a run can reach."""
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            rows: list[tuple] = []
            for row in batch.slice(start, 200).to_pylist():
                text = row["text"].encode()
                rows += [(row["doc_id"], a["place"], a["head"], a["crowded"],
                          text[max(0, a["place"] - STARTS + 1):a["place"]], text[a["place"]:a["place"] + LENGTH])
                         for a in row["anchors"]]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "place", "head", "crowded", "before", "suffix"])


def _around(before: list[bytes], suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, suffix number and start, counted from STARTS - 1 bytes before the anchor, of all runs around anchors."""
    width = STARTS - 1 + LENGTH
    text = b"".join(b.rjust(STARTS - 1, b"\0") + s.ljust(LENGTH, b"\0") for b, s in zip(before, suffixes, strict=True))
    column = np.arange(STARTS)
    # A run around two anchors appears twice; told apart by where it starts, it only equals runs of other places.
    hashes = (_run_hashes(_running_sums(np.frombuffer(text, np.uint8).reshape(-1, width)), LENGTH)
              ^ mix(column.astype(np.uint64) + np.uint64(1)))
    starts = STARTS - 1 - np.array([len(b) for b in before])[:, None]
    ends = np.array([len(s) for s in suffixes])[:, None] - HEAD
    row, start = np.nonzero((column >= starts) & (column <= ends))
    return hashes[row, start], row, start


def _repeats(columns: dict[str, list]) -> pa.RecordBatch:
    """For each suffix the bytes of its text that repeated runs around it cover. Bytes are hashed a portion at a time."""
    found = []
    for at in range(0, len(columns["suffix"]), COMPARED_AT_ONCE):
        some = slice(at, at + COMPARED_AT_ONCE)
        hashes, row, start = _around(columns["before"][some], columns["suffix"][some])
        found.append((hashes, row + at, start))
    hashes, row, start = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(hashes), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    row, start = row[again], start[again]
    # Rows come in order, and the starts of each row too. Two runs of one row overlap, so they cover all between them.
    edge = np.flatnonzero(np.diff(row, prepend=-1))
    last = np.append(edge[1:], len(row)) - 1 if len(row) else edge
    place = np.array(columns["place"])[row[edge]] - STARTS + 1
    return pa.RecordBatch.from_arrays([pa.array(np.array(columns["doc_id"])[row[edge]], pa.int64()),
                                       pa.array(place + start[edge]), pa.array(place + start[last] + LENGTH)],
                                      ["doc_id", "start", "end"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares sorted suffixes in portions that never part equal heads."""
    held: dict[str, list] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, COMPARED_AT_ONCE):
            for name, values in batch.slice(start, COMPARED_AT_ONCE).to_pydict().items():
                held.setdefault(name, []).extend(values)
            suffixes = held["suffix"]
            end = len(suffixes) - 1
            while end and suffixes[end - 1][:HEAD] == suffixes[-1][:HEAD]:
                end -= 1
            if end:  # the last head may go on in the next portion
                yield _repeats({name: values[:end] for name, values in held.items()})
                held = {name: values[end:] for name, values in held.items()}
    if held.get("suffix"):
        yield _repeats(held)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run around crowded anchors: its text, head, hash and start."""
    for batch in batches:
        for at in range(0, batch.num_rows, COMPARED_AT_ONCE):
            part = batch.slice(at, COMPARED_AT_ONCE)
            hashes, row, start = _around(part.column("before").to_pylist(), part.column("suffix").to_pylist())
            place = part.column("place").to_numpy().astype(np.int64) - STARTS + 1
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), part.column("head").take(pa.array(row)),
                 pa.array(hashes.view(np.int64)), pa.array(place[row] + start)], ["doc_id", "head", "run", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text, kept, at, n_spans = row["text"].encode(), [], 0, 0
            for span in sorted(row["spans"], key=lambda s: s["start"]):
                if span["start"] > at or not n_spans:
                    kept.append(text[at:span["start"]])
                    n_spans += 1
                at = max(at, span["end"])
            left = b"".join([*kept, text[at:]])
            rows.append((row["doc_id"], len(text) - len(left), n_spans, left))
        columns = zip(*rows) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (
            pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (`doc_id`, `text`): doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Texts count as UTF-8 and a null text as empty. n_spans counts the unbroken runs
    removed; kept_sha256 is the digest of what is left. Ids are taken as unique. Other
    columns are ignored; an empty table gives no rows."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    read = stage(texts.mapInArrow(_read, "doc_id long, n_bytes long, text_sha256 string, heads array<long>, "
                                         "surroundings array<long>, places array<int>"), "anchors")
    copies = stage(read.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
                   .filter("copies > 1"), "copies")
    # Anchors of texts that surely have no copy stay where they are.
    firsts = rows_near(read, copies, "text_sha256").join(copies, "text_sha256", "left").filter(
        "copies is null or doc_id = first_id").select(read.columns)
    single = (rows_near(read, copies, "text_sha256", "left_anti").union(firsts)
              .select("doc_id", "n_bytes", F.explode(F.arrays_zip("heads", "surroundings", "places")).alias("a"))
              .select("doc_id", "n_bytes", F.col("a.heads").alias("head"), F.col("a.surroundings").alias("around"),
                      F.col("a.places").alias("place")))
    heads = stage(single.groupBy("head").agg(F.count("*").alias("n")).filter("n > 1").select("head"), "heads")
    open_anchors = rows_near(single, heads, "head")
    kinds = stage(open_anchors.groupBy("head", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("first")), "surroundings")
    whole = (open_anchors.join(kinds.filter("n > 1").select("head", "around"), ["head", "around"])
             .select("doc_id", F.greatest(F.col("place") - (STARTS - 1), F.lit(0)).cast("long").alias("start"),
                     F.least(F.col("place") + LENGTH, "n_bytes").alias("end")))
    shared = kinds.groupBy("head").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    compared = stage(kinds.join(shared, "head").groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(
        F.struct("first.place", "head", (F.col("kinds") > HEAD_SUFFIXES).alias("crowded"))).alias("anchors")), "compared")
    # Both steps that need the texts are part of one query, which moves them once: a sort-merge join at any size, with
    # nothing before it that would make the two differ.
    suffixes = texts.join(compared.hint("merge"), "doc_id").mapInArrow(
        _suffixes, "doc_id long, place int, head long, crowded boolean, before binary, suffix binary")
    met = (suffixes.filter("not crowded").select("doc_id", "place", "before", "suffix")
           .repartitionByRange(F.substring("suffix", 1, HEAD)).sortWithinPartitions("suffix")
           .mapInArrow(_compared, "doc_id long, start long, end long"))
    runs = suffixes.filter("crowded").mapInArrow(_runs, "doc_id long, head long, run long, start long")
    again = runs.groupBy("head", "run").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    counted = runs.join(again, ["head", "run"]).select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))
    spans = whole.union(met).union(counted).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = (texts.join(spans.hint("merge"), "doc_id")
           .mapInArrow(_cut, "doc_id long, n_removed long, n_spans long, kept binary")
           .select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
    whole = F.col("copies").isNotNull() & (F.col("n_bytes") >= LENGTH)
    return (read.drop("heads", "surroundings", "places").join(copies, "text_sha256", "left").join(cut, "doc_id", "left")
            .select("doc_id", "n_bytes",
                    F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(whole, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", "text_sha256"))
                    .alias("kept_sha256")))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents of the folder without passages of 200 bytes that repeat."""
    return without_repeats(documents(spark, folder))
