"""Packing tokenised documents into sequences of a fixed number of tokens.

A document becomes its token ids and an end token. One longer than a sequence
is cut into full sequences behind a shorter first piece. How pieces share
sequences is bin packing, and depends only on how many pieces there are of each
length. That table has at most as many rows as a sequence has tokens, whatever
the corpus, so the plan is made from it alone, by bin completion: take the
longest piece left, list the fillings of the room beside it that no other
filling dominates, and branch on them, least waste first. A filling is used as
often as the counts allow at once. Best-fit gives the first incumbent, and a
branch whose waste cannot beat the incumbent is dropped. The search goes on from the
sequences that are worst filled, and takes in more of the others as long as that saves
none.

Pieces then look up their place by their rank among those of equal length. Ranks
come from counts in small buckets, so a length that a third of all pieces share
is spread over many tasks.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations
from math import gcd

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.llm.bpe import WORDS, read_vocabulary, token_bytes
from airgrid.llm.tables import documents, stage

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
BUCKET_PIECES = 50_000
# Steps of the search for a better plan after its first complete one.
SEARCH_STEPS = 500
# About as many sequences are planned at a time when a plan is repeated.
FRACTION = 2000

Filling = tuple[int, ...]
Pattern = tuple[Filling, int]


# --- Pieces ---

@lru_cache(maxsize=2)
def _encoding(vocabulary_json: str) -> tiktoken.Encoding:
    """The vocabulary in a compiled encoder: merges come in the order of ids."""
    vocabulary = json.loads(vocabulary_json)
    special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
    ranks = {token: i for i, token in token_bytes(vocabulary).items() if i not in special.values()}
    return tiktoken.Encoding("byte-level", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=special)


def _token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    if any(s in text for s in encoding.special_tokens_set):
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)


def _cut(vocabulary, capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(vocabulary.value)
    for batch in batches:
        docs, rows = [], []
        for i, text in enumerate(batch.column("text")):
            ids = np.array([*_token_ids(encoding, text.as_py() or ""), END_TOKEN], "<u4")
            first = len(ids) % capacity or capacity
            cuts = [0, *range(first, len(ids) + 1, capacity)]
            for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                docs.append(i)
                rows.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(docs, pa.int64())), pa.array(columns[0].astype("int32")),
             *map(pa.array, columns[1:])], ["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary_path: str | None = None) -> DataFrame:
    """Pieces of every row of `docs` (`doc_id`, `text`): doc_id, piece, start, length, ids_crc32."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _cut(vocabulary, capacity, b),
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


# --- The plan ---

def _times(filling: Filling, left: dict[int, int]) -> int:
    """How often `filling` can be taken from the counts `left`."""
    return min(left[n] // filling.count(n) for n in set(filling))


def _take(filling: Filling, times: int, left: dict[int, int]) -> None:
    for n in filling:
        left[n] -= times


def best_fit(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Fills each sequence with the longest piece left, then again and again the longest that fits."""
    left, plan = {n: c for n, c in left.items() if c}, []
    lengths = sorted(left)
    while lengths:
        room, filling, at = capacity, [], len(lengths)
        while at := bisect_right(lengths, room, 0, at):
            n = lengths[at - 1]
            fits = min(room // n, left[n])
            filling += [n] * fits
            room -= n * fits
            at -= 1
        times = _times(tuple(filling), left)
        plan.append((tuple(filling), times))
        _take(tuple(filling), times, left)
        for n in set(filling):
            if not left[n]:
                del lengths[bisect_right(lengths, n) - 1]
    return plan


def _dominated(filling: Filling, slack: int, present: int) -> bool:
    """Whether one longer piece could stand for some pieces of `filling` and still fit.

    The pieces it frees can then go wherever it would have gone. Bit n of `present` is set if
    there are pieces of length n."""
    one, more = 0, 0  # sums of one and of several pieces, as bits
    for n in filling:
        more |= more << n | one << n
        one |= 1 << n
    within, reach = present >> 1, 1  # sums that some length exceeds by 1 to `slack`
    if slack:
        while reach < slack:
            step = min(reach, slack - reach)
            within |= within >> step
            reach += step
    else:
        within = 0
    return bool(one & within or more & (within | present))


def fillings(left: dict[int, int], lengths: list[int], present: int, room: int) -> Iterator[Filling]:
    """Undominated fillings of `room` with pieces that are `left`, least waste first.

    Each length that fits begins one filling, which the longest pieces that still fit complete."""
    fitting = np.array(lengths[:bisect_right(lengths, room)])
    if not len(fitting):
        yield ()
        return
    counts = np.array([left[n] for n in lengths[:len(fitting)]])
    at, rest = np.arange(len(fitting)), np.full(len(fitting), room)
    places, times = [], []
    while True:
        taken = np.where(at >= 0, np.minimum(rest // fitting[at], counts[at]), 0)
        if not taken.any():
            break
        rest = rest - taken * fitting[at]
        places.append(at)
        times.append(taken)
        # Only shorter pieces follow.
        at = np.maximum(np.minimum(at, np.searchsorted(fitting, rest, "right")) - 1, -1)
    pieces = np.sum(times, axis=0)
    for i in np.lexsort([pieces, rest]):
        filling = tuple(int(fitting[p[i]]) for p, t in zip(places, times) for _ in range(t[i]))
        if not _dominated(filling, int(rest[i]), present):
            yield filling


def _least_sequences(counts: dict[int, int], capacity: int) -> int:
    """No plan has fewer sequences than this."""
    total = sum(n * c for n, c in counts.items())
    return max(-(-total // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))


def _sequences(plan: list[Pattern]) -> int:
    return sum(times for _, times in plan)


def _worst_filled(plan: list[Pattern], size: int) -> tuple[list[Pattern], list[Pattern]]:
    """The `size` least filled sequences of `plan`, and the others."""
    worst, others = [], []
    for filling, times in sorted(plan, key=lambda p: sum(p[0])):
        taken = min(times, size)
        size -= taken
        worst += [(filling, taken)] * (taken > 0)
        others += [(filling, times - taken)] * (times > taken)
    return worst, others


def _improved(counts: dict[int, int], capacity: int, steps: int) -> list[Pattern]:
    """The plan of a search over all pieces, whose worst filled sequences are planned anew as long as that saves some."""
    best = _searched(counts, capacity, steps)
    lower, size, n_sequences = _least_sequences(counts, capacity), 4, _sequences(best)
    while n_sequences > lower and size <= n_sequences:
        worst, others = _worst_filled(best, size)
        part: Counter[int] = Counter()
        for filling, times in worst:
            for n in filling:
                part[n] += times
        better = _searched(part, capacity, steps // 10)
        saved = size - _sequences(better)
        if saved > 0:
            best, n_sequences = others + better, n_sequences - saved
        else:
            size *= 2
    return best


def plan_sequences(counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS) -> list[Pattern]:
    """Fillings and how many sequences use each, together taking exactly `counts` pieces of each length.

    Large counts are planned for a fraction of the pieces, and that plan is repeated; the pieces
    that remain have a plan of their own. So a corpus of the same make-up needs no more
    sequences for its size when it grows. `steps` bounds the search that follows the first
    complete plan; any plan is whole."""
    counts = {n: c for n, c in counts.items() if c}
    common = gcd(*counts.values()) if counts else 1
    counts = {n: c // common for n, c in counts.items()}
    best, least = _improved(counts, capacity, steps), _least_sequences(counts, capacity)
    share = 1 << max(0, (_sequences(best) // FRACTION).bit_length() - 1)
    if share > 1 and _sequences(best) > least:
        part = _improved({n: c // share for n, c in counts.items() if c >= share}, capacity, steps)
        rest = _improved({n: c % share for n, c in counts.items() if c % share}, capacity, steps)
        best = min(best, [(f, times * share) for f, times in part] + rest, key=_sequences)
    return [(filling, times * common) for filling, times in best]


def _searched(counts: dict[int, int], capacity: int, steps: int) -> list[Pattern]:
    """The best plan that bin completion finds, or else that of best-fit."""
    total = sum(n * c for n, c in counts.items())
    lower = _least_sequences(counts, capacity)
    best = best_fit(counts, capacity)
    best_size = _sequences(best)

    left, plan, used, waste, complete = dict(counts), [], 0, 0, False
    lengths = sorted(left)
    branches: list[Iterator[Filling]] = []

    def change(filling: Filling, times: int) -> None:
        """Add (or, if negative, undo) sequences of a filling."""
        nonlocal used, waste
        for n in set(filling):
            if not left[n]:
                insort(lengths, n)
            left[n] -= times * filling.count(n)
            if not left[n]:
                del lengths[bisect_right(lengths, n) - 1]
        used, waste = used + times, waste + times * (capacity - sum(filling))

    while best_size > lower and steps > 0:
        steps -= complete
        # No plan that goes on from here wastes less, so it can't be smaller than the best one.
        hopeless = waste > (best_size - 1) * capacity - total
        if lengths and not hopeless:
            longest = lengths[-1]
            change((longest,), 1)
            options = fillings(left, lengths, sum(1 << n for n in lengths), capacity - longest)
            first = next(options, ())
            change((longest,), -1)
            branches.append((longest, *f) for f in chain([first], options))
        else:
            if not lengths and used < best_size:
                best, best_size = list(plan), used
            complete = True
        # Go on with the next filling of the deepest branch that has one.
        fresh = bool(lengths) and not hopeless
        while branches:
            if not fresh:
                undone, times = plan.pop()
                change(undone, -times)
            if (filling := next(branches[-1], None)) is not None:
                break
            branches.pop()
            fresh = False
        if not branches:
            break
        times = _times(filling, left)
        plan.append((filling, times))
        change(filling, times)
    return best


# --- Places ---

def _slots(plan: list[Pattern], capacity: int) -> np.ndarray:
    """The plan by piece: rows of length, first rank, first sequence, pieces of that length a sequence, offset.

    Sorted by length and rank, so that a piece finds its row by binary search."""
    rows, next_rank, sequence = [], dict.fromkeys(range(capacity + 1), 0), 0
    for filling, times in plan:
        offset = 0
        for n in sorted(set(filling), reverse=True):
            each = filling.count(n)
            rows.append((n, next_rank[n], sequence, each, offset))
            next_rank[n] += each * times
            offset += each * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(slots, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    length, first_rank, first_sequence, each, offset = slots.value.T
    keys = length * 2**48 + first_rank
    for batch in batches:
        n, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
        row = np.searchsorted(keys, n * 2**48 + rank, "right") - 1
        later, slot = np.divmod(rank - first_rank[row], each[row])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(first_sequence[row] + later), pa.array(offset[row] + slot * n)],
            [*batch.schema.names[:-1], "sequence_id", "offset"])


def _ranked(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """`pieces` with their `rank` among those of equal length, from 0 and without gaps."""
    buckets = -(-n_pieces // BUCKET_PIECES)
    spread = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (spread.groupBy("length", "bucket").count()
              .select("length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32"))
    return (spread.withColumn("within", within).join(before, ["length", "bucket"])
            .select(*pieces.columns, (F.col("before") + F.col("within") - 1).cast("bigint").alias("rank")))


def pack(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary_path: str | None = None) -> DataFrame:
    """Every piece of `docs` (`doc_id`, `text`) with its place in a sequence of at most `capacity` tokens.

    Columns: doc_id, piece, start (tokens of the document before it), length,
    ids_crc32, sequence_id, offset. A null or empty text is its end token alone.
    Rows that repeat an id are packed each for itself. Other columns are ignored;
    an empty table gives no rows."""
    pieces = stage(token_pieces(docs, capacity, vocabulary_path), "pieces")
    # At most `capacity` rows, whatever the number of documents.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    slots = docs.sparkSession.sparkContext.broadcast(_slots(plan, capacity))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return _ranked(pieces, max(1, sum(counts.values()))).mapInArrow(
        lambda b: _place(slots, b), f"{schema}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder packed into sequences of 1024 tokens."""
    return pack(documents(spark, folder))
