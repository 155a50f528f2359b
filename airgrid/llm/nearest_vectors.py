"""Nearest vectors by cosine: multi-index hashing of learned binary codes.

A rotation, learned on a bounded sample, turns each vector into BITS signs; near
vectors differ in few of them. Codes are cut into STRINGS substrings, and each
substring has an index of its own. If two codes differ in at most r bits, then one
of their substrings differs in few (pigeonhole principle), so a query looks up, in
each index, all substrings that near to its own. That finds every code within the
radius. The vectors behind these codes are then compared in double precision.

The radius is the one within which the sample's own nearest neighbours lie. Queries
that find too few vectors within it look at all of them.

The indexes are dealt over tasks by the sizes of their entries. A large entry, such
as that of a vector with very many copies, is split.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.llm.shingles import mix
from airgrid.llm.tables import stage
from airgrid.llm.vectors import as_matrix, embeddings, finite_vectors

BITS = 64
STRINGS = 8
VALUES = 1 << BITS // STRINGS
# Vectors that the rotation and the radius are learned from.
SAMPLE = 10_000
# Share of the sample's nearest neighbours that lie within the radius.
RECALL = 0.98
TURNS = 30
# Index entries that a task holds at a time, and pairs of vectors that it compares at once.
TASK_ENTRIES = 100_000
PAIRS = 1 << 18


@dataclass(frozen=True)
class VectorCodes:
    """A learned rotation, and the number of bits in which near vectors differ at most."""
    rotation: np.ndarray
    radius: int

    def codes(self, units: np.ndarray) -> np.ndarray:
        return np.packbits(units @ self.rotation > 0, axis=1).view(np.uint64).ravel()


def unit_vectors(column: pa.Array) -> np.ndarray:
    rows = as_matrix(column)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_codes(units: np.ndarray, nearest: int) -> VectorCodes:
    """Learn from the sample `units`: turn it until its components are as close to their signs as they get."""
    rng = np.random.default_rng(17)
    width = units.shape[1]
    rotation = np.linalg.qr(rng.normal(size=(max(width, BITS),) * 2))[0][:width, :BITS]
    for _ in range(TURNS):
        left, _, right = np.linalg.svd(units.T @ np.sign(units @ rotation), full_matrices=False)
        rotation = left @ right
    learned = VectorCodes(rotation, 0)
    codes, radii = learned.codes(units), []
    for start in range(0, min(len(units), 1000), 100):
        rows = np.arange(start, min(start + 100, len(units)))
        scores = units[rows] @ units.T
        scores[np.arange(len(rows)), rows] = -2
        near = np.argsort(-scores, axis=1)[:, :min(nearest, len(units) - 1)]
        radii.append(np.bitwise_count(codes[rows, None] ^ codes[near]).ravel())
    radii = np.concatenate(radii)
    return VectorCodes(rotation, int(np.quantile(radii, RECALL, method="higher")) if len(radii) else BITS)


def substring_radii(radius: int) -> np.ndarray:
    """For each index, in how many bits a substring may differ; -1: it need not be asked.

    Codes that differ in more bits than this in every substring differ in over `radius` bits."""
    if radius >= BITS:
        return np.array([BITS] + [-1] * (STRINGS - 1))
    share, more = divmod(radius + 1, STRINGS)
    return share - 1 + (np.arange(STRINGS) < more)


def _substrings(codes: np.ndarray) -> np.ndarray:
    """Substrings of each code, numbered through all indexes."""
    return codes.view(np.uint8).reshape(-1, STRINGS) + np.arange(STRINGS) * VALUES


@dataclass(frozen=True)
class Dealing:
    """Which task holds which index entries: entry e is split over `parts[e]` tasks, listed from `first[e]` on."""
    parts: np.ndarray
    first: np.ndarray
    task: np.ndarray
    tasks: int

    @staticmethod
    def by_size(sizes: np.ndarray, tasks: int) -> Dealing:
        parts = np.maximum(1, -(-sizes * tasks // max(1, sizes.sum())))
        first = np.concatenate([[0], np.cumsum(parts)[:-1]])
        task = np.zeros(parts.sum(), np.int32)
        loads = [(0, t) for t in range(tasks)]
        share = np.repeat(sizes / parts, parts)
        for piece in np.argsort(-share, kind="stable"):
            load, t = loads[0]
            task[piece] = t
            heapq.heapreplace(loads, (load + share[piece], t))
        return Dealing(parts, first, task, tasks)


def _rows(task, entry, query, ids, codes, vectors) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(task, pa.int32()), pa.array(np.full(len(task), query)), pa.array(entry, pa.int32()), ids,
         pa.array(codes.view(np.int64)), vectors], ["task", "query", "entry", "vec_id", "code", "embedding"])


def _first_of(keys: np.ndarray, count: int) -> np.ndarray:
    """Places of the first `count` of each run of equal `keys`."""
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    index = np.arange(len(keys))
    return np.flatnonzero(index - np.maximum.accumulate(np.where(new, index, 0)) < count)


class _Entry:
    """One index entry's vectors; a vector that many ids share is there once, with as many ids as can be in a result."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, units: np.ndarray, nearest: int):
        _, vector = np.unique(units.view(np.dtype((np.void, units.shape[1] * 8))).ravel(), return_inverse=True)
        order = np.lexsort([ids, vector])
        order = order[_first_of(vector[order], nearest + 1)]
        self.ids, vector = ids[order], vector[order]
        heads = _first_of(vector, 1)
        self.bounds = np.append(heads, len(order))
        self.codes, self.units = codes[order[heads]], units[order[heads]]

    def near(self, ids, codes, units, radius, nearest) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query, id, score) of at least the `nearest` best within the radius, for each query."""
        for start in range(0, len(ids), max(1, PAIRS // len(self.codes))):
            rows = slice(start, start + max(1, PAIRS // len(self.codes)))
            scores = units[rows] @ self.units.T
            scores[np.bitwise_count(codes[rows, None] ^ self.codes) > radius] = -2
            # A query may meet itself, so one more counts; sums in another order may differ in the last digits.
            last = max(0, scores.shape[1] - nearest - 1)
            least = np.partition(scores, last, axis=1)[:, last] - 1e-12
            query, found = np.nonzero((scores >= least[:, None]) & (scores > -2))
            scores = np.clip((units[rows][query] * self.units[found]).sum(1), -1, 1)
            copies = np.diff(self.bounds)[found]
            at = np.repeat(self.bounds[found] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
            query, scores, other = np.repeat(ids[rows][query], copies), np.repeat(scores, copies), self.ids[at]
            yield query[query != other], other[query != other], scores[query != other]


def _best(found: list, nearest: int) -> pa.RecordBatch:
    """The `nearest` best of each query, each id once."""
    query, other, score = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort([other, -score, query])
    query, other, score = query[order], other[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (other[1:] != other[:-1])
    query, other, score = query[new], other[new], score[new]
    kept = _first_of(query, nearest) if len(query) else slice(0)
    return pa.RecordBatch.from_pydict({"query_id": query[kept], "vec_id": other[kept], "score": score[kept]})


def _searched(radius: int, nearest: int):
    """Search of each task: first come its index entries, then all queries that may find something in them."""
    limits = np.repeat(substring_radii(radius), VALUES)
    distances = np.bitwise_count(np.arange(VALUES)[:, None] ^ np.arange(VALUES))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, entries = None, [], None
        for batch in batches:
            tasks = batch.column("task").to_numpy()
            kinds = batch.column("query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((tasks[1:] != tasks[:-1]) | (kinds[1:] != kinds[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(tasks)]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                ids, codes = part.column("vec_id").to_numpy(), part.column("code").to_numpy().view(np.uint64)
                units = unit_vectors(part.column("embedding"))
                if tasks[start] != task:
                    task, held, entries = tasks[start], [], None
                if not kinds[start]:
                    held.append((part.column("entry").to_numpy(), ids, codes, units))
                    continue
                if entries is None:
                    entry, *columns = (np.concatenate(x) for x in zip(*held, strict=True)) if held else [np.empty(0)]
                    entries = {e: _Entry(*(c[entry == e] for c in columns), nearest) for e in np.unique(entry)}
                    held = []
                own, found = _substrings(codes), []
                for e, those in entries.items():
                    at = np.flatnonzero(distances[e % VALUES, own[:, e // VALUES] % VALUES] <= limits[e])
                    found += those.near(ids[at], codes[at], units[at], radius, nearest)
                if found:
                    yield _best(found, nearest)
    return search


def _search(vectors: DataFrame, queries: DataFrame, codes: VectorCodes, radius: int, nearest: int) -> DataFrame:
    """For each query the `nearest` vectors among those within `radius`, as (query_id, vec_id, score)."""
    limits = substring_radii(radius)
    used = np.flatnonzero(limits >= 0)

    def entries(batches):
        for batch in batches:
            values = _substrings(codes.codes(unit_vectors(batch.column("embedding"))))[:, used]
            entry, rows = np.unique(values, return_counts=True)
            yield pa.RecordBatch.from_pydict({"entry": entry.astype(np.int32), "rows": rows})

    # One number for each value of each substring.
    sizes = np.zeros(STRINGS * VALUES, np.int64)
    for r in vectors.mapInArrow(entries, "entry int, rows long").groupBy("entry").agg(F.sum("rows").alias("rows")).collect():
        sizes[r["entry"]] = r["rows"]
    least = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealing = Dealing.by_size(sizes, max(least, int(sizes.sum() // TASK_ENTRIES)))
    near = np.bitwise_count(np.arange(VALUES)[:, None] ^ np.arange(VALUES))

    def indexed(batches):
        for batch in batches:
            own = codes.codes(unit_vectors(batch.column("embedding")))
            entry = _substrings(own)[:, used].ravel()
            row = np.repeat(np.arange(len(own)), len(used))
            turn = mix(batch.column("vec_id").to_numpy().astype(np.uint64))[row] % dealing.parts[entry].astype(np.uint64)
            yield _rows(dealing.task[dealing.first[entry] + turn.astype(np.int64)], entry, False,
                        batch.column("vec_id").take(pa.array(row)), own[row], batch.column("embedding").take(pa.array(row)))

    # Tasks that hold a part of an entry.
    holders = np.zeros((len(sizes), dealing.tasks), bool)
    holders[np.repeat(np.arange(len(sizes)), dealing.parts), dealing.task] = True
    holders[sizes == 0] = False

    def asked(batches):
        for batch in batches:
            own = codes.codes(unit_vectors(batch.column("embedding")))
            values = _substrings(own) % VALUES
            rows = np.zeros((len(own), dealing.tasks), bool)
            for i in used:
                tasks = holders[i * VALUES:(i + 1) * VALUES]
                reached = (near <= limits[i]).astype(np.float32) @ tasks.astype(np.float32) > 0
                rows |= reached[values[:, i]]
            row, task = np.nonzero(rows)
            yield _rows(task, np.full(len(row), -1), True, batch.column("vec_id").take(pa.array(row)), own[row],
                        batch.column("embedding").take(pa.array(row)))

    vector = vectors.schema["embedding"].dataType.simpleString()
    schema = f"task int, query boolean, entry int, vec_id long, code long, embedding {vector}"
    dealt = vectors.mapInArrow(indexed, schema).unionAll(queries.mapInArrow(asked, schema))
    found = (dealt.repartitionById(dealing.tasks, "task").sortWithinPartitions("task", "query")
             .mapInArrow(_searched(radius, nearest), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= nearest))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 5) -> DataFrame:
    """The `nearest` rows of `vectors` for each of `queries` (both `vec_id`, `embedding`) by cosine.

    Columns: query_id, rank from 1, vec_id, score; equal scores are ranked by vec_id.
    Rows with the query's own id are left out; of rows that share another id, the
    nearest counts. A query has fewer results only if there are no more vectors.
    Rows without id, and vectors that are null, zero or hold null or non-finite
    components, take no part. Vectors of different lengths are an error. Other columns
    are ignored; empty tables give no rows."""
    vectors, queries = (
        finite_vectors(rows).where(F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0))
        .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding") for rows in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = learn_codes(unit_vectors(sample.column(0).combine_chunks()), nearest)
    found = stage(_search(vectors, queries, codes, codes.radius, nearest), "nearest")
    served = found.where(F.col("rank") == nearest).select(F.col("query_id").alias("vec_id"))
    rest = stage(queries.join(served, "vec_id", "left_anti"), "nearest-rest")
    if rest.isEmpty():
        return found
    served = found.join(served.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi")
    return served.unionAll(_search(vectors, rest, codes, BITS, nearest))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one of the folder, among all of them."""
    rows = embeddings(spark, folder)
    return nearest_vectors(rows, rows.where(F.col("vec_id") % 50 == 0))
