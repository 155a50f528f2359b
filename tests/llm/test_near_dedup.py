"""Near-duplicates against all pairs of small tables."""

import random

import numpy as np

from airgrid.llm import near_dedup
from airgrid.llm.near_dedup import banding, drop_near_duplicates, near_duplicates, signatures


def shingles(text, words):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())


def expected(rows, words, percent):
    """Components over all pairs, by brute force."""
    sets = {i: shingles(t, words) for i, t in rows}
    low = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(low[a], low[b]), min(low[a], low[b])
                low = {i: new if c == old else c for i, c in low.items()}
    return {(i, len(sets[i]), low[i], low[i] == i) for i in sets}


def corpus(seed, n):
    """Random texts, copies with a few changed words, chains of such copies, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 120))) for _ in range(n)]
    for _ in range(n * 2):
        w = rng.choice(texts).split()
        for _ in range(rng.randrange(0, 3)):
            w[rng.randrange(len(w))] = rng.choice(vocabulary)
        texts.append(rng.choice([" ", "\n\t"]).join(w).title())
    texts += [None, "", " \n", "one", "One", "one two", "two one", "é É", "É É", "x" * 200_000]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_all_pairs(spark, monkeypatch):
    rows = corpus(1, 120)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", near_dedup.F.lit(1))
    assert {tuple(r) for r in near_duplicates(docs, 3, 85).collect()} == expected(rows, 3, 85)
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 5)  # neighbourhoods of many blocks
    assert {tuple(r) for r in near_duplicates(docs).collect()} == expected(rows, 5, 80)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1500).astype(np.uint64)
    a, b = signatures([pool[:1000], pool[500:]], 360)
    assert abs((a == b).mean() - 1 / 3) < 0.1
    small = signatures([pool[:1], pool[:1], pool[1:2]], 32)
    assert (small[0] == small[1]).all() and not (small[0] == small[2]).any()


def test_large_sets_are_signed_in_parts(monkeypatch):
    rng = np.random.default_rng(2)
    sets = [rng.integers(0, 2**63, n).astype(np.uint64) for n in (3, 0, 500, 40, 1)]
    want = signatures(sets, 30)
    monkeypatch.setattr(near_dedup, "SIGNED_AT_ONCE", 64)
    assert (near_dedup.signature_table(sets, 30) == want).all() and near_dedup.signature_table([], 30).shape == (0, 30)


def test_bands_miss_at_most_one_in_a_million():
    for percent in (50, 80, 85, 95, 100):
        bands, rows = banding(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 1e-6


def test_dropping_and_empty_table(spark):
    rows = [(3, "a b c d e f g h", "x"), (1, "A b c d e f g h", "y"), (2, None, None), (4, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {1, 2, 4}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_words_that_defeat_polynomial_hashes(spark):
    """A Thue-Morse word and its complement agree in every polynomial hash modulo a power of two."""
    bits = [0]
    for _ in range(11):
        bits += [1 - x for x in bits]
    texts = ["".join("ab"[x ^ y] for x in bits) for y in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.kept for r in near_duplicates(docs).collect())
