"""Nearest vectors against cosines with every vector."""

import math
import random

import numpy as np
import pytest

from airgrid.llm.nearest_vectors import BITS, STRINGS, VALUES, Dealing, nearest_vectors, substring_radii

SCHEMA = "score string, vec_id long, embedding array<float>"


def plain_neighbours(rows, query_ids, nearest=5):
    """(query, rank) -> (score, id), by comparing each query with every vector."""
    usable = {i: np.array(v, np.float32).astype(float) for i, v in rows
              if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids = sorted(usable)
    units = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    out = {}
    for q in query_ids:
        if q in usable:
            scores = (units * units[ids.index(q)]).sum(1)
            best = sorted((-s, i) for s, i in zip(scores, ids) if i != q)[:nearest]
            out |= {(q, rank): (-s, i) for rank, (s, i) in enumerate(best, 1)}
    return out


def searched(spark, rows, query_ids):
    table = spark.createDataFrame([("x", i, v) for i, v in rows], SCHEMA).repartition(3)
    found = nearest_vectors(table, table.where(table.vec_id.isin(query_ids))).collect()
    assert len(found) == len({(r.query_id, r.rank) for r in found})
    return {(r.query_id, r["rank"]): (r.score, r.vec_id) for r in found}


@pytest.mark.parametrize("width", [16, 64, 100])
def test_recall_and_scores(spark, width):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(30, width))
    rows = [(i, (centres[i % 30] + rng.normal(size=width) * 0.6).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[7][1]) for i in range(1500)]  # a third of all are copies
    query_ids = list(range(0, 4500, 50)) + [7]
    got, want = searched(spark, rows, query_ids), plain_neighbours(rows, query_ids)
    assert got.keys() == want.keys()
    hits = sum(got[k][1] in {want[k[0], r][1] for r in range(1, 6)} for k in got)
    assert hits >= 0.9 * len(want)
    assert [got[7, r][1] for r in range(1, 6)] == [3000, 3001, 3002, 3003, 3004]
    by_id = dict(rows)
    for (q, _), (score, i) in got.items():
        a, b = (np.array(by_id[x], np.float32).astype(float) for x in (q, i))
        assert score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)


def test_broken_vectors_and_few_candidates(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(4)]
    rows += [(4, None), (5, [0.0] * 8), (6, [None] * 8), (7, [float("nan")] * 8), (8, [float("inf")] * 8)]
    rows += [(9, [2 * x for x in rows[0][1]])]  # the same direction
    got, want = searched(spark, rows, list(range(10))), plain_neighbours(rows, range(10))
    assert {k: i for k, (_, i) in got.items()} == {k: i for k, (_, i) in want.items()}
    assert len(got) == 5 * 4
    assert searched(spark, rows[4:9], [4, 5]) == {} and searched(spark, rows[:1], [0]) == {}


def test_every_code_within_the_radius_shares_a_near_substring():
    rng = np.random.default_rng(1)
    for radius in range(BITS + 1):
        limits = substring_radii(radius)
        for _ in range(50):
            changed = np.zeros(BITS, int)
            changed[rng.permutation(BITS)[:radius]] = 1
            assert (changed.reshape(STRINGS, -1).sum(1) <= limits).any()


def test_large_entries_are_split():
    sizes = np.ones(STRINGS * VALUES, np.int64)
    sizes[3] = 1000
    dealing = Dealing.by_size(sizes, 12)
    loads = np.bincount(dealing.task, np.repeat(sizes / dealing.parts, dealing.parts), 12)
    assert dealing.parts[3] > 1 and loads.max() < 1.2 * loads.mean()
