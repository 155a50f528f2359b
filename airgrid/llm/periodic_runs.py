"""Runs of periodic text: word sequences that keep repeating, as broken generators and scrapers leave them.

A run is a stretch of words with smallest period q, at least MIN_WORDS words and
MIN_PERIODS periods long, that no neighbouring word extends.

Runs are found with the suffix automaton of the words. Its suffix links form a
tree in which the way from a prefix to the root passes all suffixes of that
prefix. Each word marks this way with its own place, as the access operation of a
link-cut tree does: the way falls into pieces that were last marked by one earlier
place each. If a piece holds suffixes of up to L words and was last marked d words
ago, then the last L + d words have period d; with L of at least d they are a
square. A run is complete where the next word breaks the period.

The automaton needs only passages that can lie in a run. Each word of a run lies in
a sequence of REPEATED words that occurs twice in the text, so all others are set
aside beforehand, for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.llm.shingles import mix

MIN_WORDS = 24
MIN_PERIODS = 3
# A run of n words and period q repeats its first n - q words, and q is at most n / MIN_PERIODS.
REPEATED = MIN_WORDS - MIN_WORDS // MIN_PERIODS
# Bytes of text that are looked at together; a longer text is looked at alone.
PORTION_BYTES = 8 << 20

RUN = "struct<start: long, length: long, period: long>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's states: their links, their longest lengths, and the state of each prefix.

    State 0 stands for no state, state 1 for the empty sequence."""
    link, length, following = [0, 0], [0, 0], [{}, {}]
    prefixes, last = [], 1
    for word in words:
        state = len(link)
        link.append(1)
        length.append(length[last] + 1)
        following.append({})
        p = last
        while p and word not in following[p]:
            following[p][word] = state
            p = link[p]
        if p:
            q = following[p][word]
            if length[q] != length[p] + 1:
                copy = len(link)
                link.append(link[q])
                length.append(length[p] + 1)
                following.append(following[q].copy())
                while p and following[p].get(word) == q:
                    following[p][word] = copy
                    p = link[p]
                link[q] = q = copy
            link[state] = q
        prefixes.append(state)
        last = state
    return link, length, prefixes


class MarkedWays:
    """Ways to the root of a fixed tree, each marked with the place that last passed it.

    Each marked way is a splay tree ordered by depth, whose top node carries the mark."""

    def __init__(self, parents: list[int]):
        self.up = list(parents)
        self.above = [0] * len(parents)
        self.below = [0] * len(parents)
        self.mark = [0] * len(parents)

    def _lift(self, x: int) -> None:
        """Make `x` the top of its splay tree; it takes over the mark."""
        up, above, below = self.up, self.above, self.below
        top = x
        while (y := up[top]) and (above[y] == top or below[y] == top):
            top = y
        self.mark[x] = self.mark[top]
        while x != top:
            y = up[x]
            z = 0 if y == top else up[y]
            if not z:
                turns = (x,)
            elif (above[z] == y) == (above[y] == x):
                turns = (y, x)
            else:
                turns = (x, x)
            for a in turns:  # `a` takes the place of `b`, which held it
                b = up[a]
                if above[b] == a:
                    moved = above[b] = below[a]
                    below[a] = b
                else:
                    moved = below[b] = above[a]
                    above[a] = b
                if moved:
                    up[moved] = b
                c = up[a] = up[b]
                if b == top:
                    top = a
                elif above[c] == b:
                    above[c] = a
                else:
                    below[c] = a
                up[b] = a

    def access(self, node: int, place: int) -> list[tuple[int, int]]:
        """Mark the way from `node` to the root; returns the lowest node of each piece of it, with its old mark."""
        pieces, lower = [], 0
        while node:
            self._lift(node)
            if self.mark[node]:
                pieces.append((node, self.mark[node]))
            rest = self.below[node]
            if rest:
                self.mark[rest] = self.mark[node]
            self.below[node] = lower
            lower, node = node, self.up[node]
        self.mark[lower] = place
        return pieces


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of `words`."""
    link, length, prefixes = suffix_links(words)
    ways, runs, n = MarkedWays(link), [], len(words)
    for end, state in enumerate(prefixes, 1):
        for node, before in ways.access(state, end):
            period, shared = end - before, length[node]
            if (shared >= period * (MIN_PERIODS - 1) and shared + period >= MIN_WORDS
                    and (end == n or words[end] != words[end - period])):
                runs.append((end - shared - period, shared + period, period))
    return runs


def _repeated_passages(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Bounds of the passages whose every word lies in a sequence of REPEATED words that its text holds twice."""
    n = len(words) - REPEATED + 1
    if n < 2:
        return np.empty((0, 2), np.int64)
    # Sequences twice as long from two shorter ones; the last two may overlap.
    codes, width = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while width < REPEATED:
        step = min(width, REPEATED - width)
        codes = mix(codes[:-step] * np.uint64(0x9E3779B97F4A7C15) + codes[step:])
        width += step
    codes = mix(codes + owner[:n].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    beyond = owner[:n] != owner[REPEATED - 1:]  # sequences that leave their text are no repeats
    codes[beyond] = np.arange(np.count_nonzero(beyond))
    ordered = np.sort(codes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.empty((0, 2), np.int64)
    starts = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, codes), len(twice) - 1)] == codes)
    change = np.zeros(len(words) + 1, np.int32)
    change[starts] += 1
    change[starts + REPEATED] -= 1
    covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    cuts = np.flatnonzero(owner[1:] != owner[:-1]) + 1  # passages of neighbouring texts are apart
    cuts = cuts[covered[cuts] & covered[cuts + 1]]
    return np.sort(np.concatenate([edges, cuts, cuts])).reshape(-1, 2)


def _portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of neighbouring texts of PORTION_BYTES at most together, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + PORTION_BYTES, "right")))
        yield at, to
        at = to


def _analysed(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and each text without repeats."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    sizes = pc.list_value_length(split).to_numpy()
    owner = np.repeat(np.arange(len(texts)), sizes)
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # white space at an end gives an empty word
    words, owner = words.filter(pa.array(filled)), owner[filled]
    heads = np.searchsorted(owner, np.arange(len(texts) + 1))
    codes = words.dictionary_encode().indices.to_numpy()
    keep = np.ones(len(words), bool)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for start, end in _repeated_passages(codes, owner).tolist():
        text = owner[start]
        for at, length, period in find_runs(codes[start:end].tolist()):
            keep[start + at + period:start + at + length] = False
            runs[text].append((int(start + at - heads[text]), length, period))
    found = [[dict(zip(("start", "length", "period"), r)) for r in sorted(text, key=lambda r: (r[0], r[2]))]
             for text in runs]
    offsets = np.concatenate([[0], np.cumsum(keep)])[heads]
    kept = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(keep)))
    return pa.array(found, _RUNS), pc.binary_join(kept, " ")


def _with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in _portions(batch.column("text")):
            part = batch.slice(start, end - start)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_analysed(part.column("text"))],
                                             ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every row of `docs` (`doc_id`, `text`), and its text with one period left of each.

    Columns: doc_id; runs, an array of (start, length, period) in words, by start and
    period; collapsed, the words that no run holds after its first period, joined by
    one space. Words are parted by ASCII white space. A null, empty or blank text has no
    runs and collapses to an empty one. Rows are independent: repeated ids or texts
    give a row each, a null id stays, and other columns are ignored."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _with_runs, f"doc_id {kind}, runs array<{RUN}>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: its number of runs, the run with most periods, and digests of runs and collapsed text.

    Among runs with equally many periods the first one counts, then that of the shortest
    period. Its columns are null for a text without runs."""
    # Fractions of whole numbers below 2**26 differ as doubles too.
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("first"), (-r["period"]).alias("shortest"),
        r["length"].alias("length")))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    top = F.col("top")
    return periodic_runs(docs).select("*", F.array_max(ranked).alias("top")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-top["first"]).alias("start"), top["length"].alias("length"), (-top["shortest"]).alias("period"),
        F.expr("(1000 * top.length) div -top.shortest").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
