"""Vector codes against plain Python that compares each part with every entry."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from airgrid.llm.vector_codes import compressed_vectors, nearest_entries

SCHEMA = "label int, vec_id long, embedding array<float>, code string"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[row[p] for row in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for row in cut:
                members[nearest(row[p], book)[1]].append(row[p])
            for i, found in members.items():
                book[i] = [sum(x) // len(found) for x in zip(*found)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    best = [[nearest(row[p], books[p]) for p in range(parts)] for row in cut]
    errors = [sum(d for d, _ in row) for row in best]
    by_label = defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    return [(i, "".join(f"{e:02x}" for _, e in row), error, by_label[label], digest)
            for (i, _, label), row, error in zip(kept, best, errors)]


@pytest.mark.parametrize("n", [5, 300])
def test_equals_plain_python(spark, n):
    rng = random.Random(n)
    # Coarse values, so that many distances are equal.
    rows = [(i, [rng.randrange(-3, 4) / 64 for _ in range(32)], rng.choice([1, 2, None])) for i in range(n)]
    rows += [(n + i, rows[i][1], 1) for i in range(n // 2)]
    rows += [(-1, None, 1), (-2, [float("nan")] + [0.0] * 31, 1), (-3, [None] * 32, 2), (-4, [float("-inf")] * 32, 2)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(label, i, v, "x") for i, v, label in rows], SCHEMA).repartition(3)
    assert sorted(tuple(r) for r in compressed_vectors(table).collect()) == plain_codes(rows)


def test_search_finds_the_first_nearest_entry():
    rng = np.random.default_rng(3)
    for width in (1, 3, 8):
        parts, entries = (rng.integers(-9, 9, (n, width)) for n in (400, 50))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(2)
        choice, best = nearest_entries(parts, entries)
        assert (choice == distances.argmin(1)).all() and (best == distances.min(1)).all()


def test_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, 1, None, "x")], SCHEMA)
    assert compressed_vectors(table).count() == 0 and compressed_vectors(table.limit(0)).count() == 0
