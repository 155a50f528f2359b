"""Periodic runs against a search through all periods, on made-up words."""

import hashlib
import random

import pytest

from airgrid.llm.periodic_runs import find_runs, periodic_runs, run_summary


def all_runs(words):
    """Every stretch that equals itself some words later, unless a shorter period holds it."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period) and not any(
                    s <= start and start + length <= s + n and period % p == 0 for s, n, p in found):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng, letters):
    words = [rng.choice(letters) for _ in range(rng.randrange(200))]
    for _ in range(rng.randrange(3)):
        start = rng.randrange(len(words) + 1)
        loop = words[start:start + rng.randrange(1, 20)]
        words[start + len(loop):start + len(loop)] = loop * rng.randrange(8)
    return words


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgh"])
def test_equals_search_through_all_periods(letters):
    rng = random.Random(len(letters))
    for _ in range(150):
        words = made_up_words(rng, letters)
        codes = [ord(w) for w in words]
        assert sorted(find_runs(codes), key=lambda r: (r[0], r[2])) == all_runs(words)


def test_texts_of_a_table(spark):
    rng = random.Random(7)
    texts = [None, "", " \t\n", "loop " * 23, "loop " * 24, "x" * 200_000, "  é " * 30]
    texts += [rng.choice([" ", "\n", " \t "]).join(made_up_words(rng, "abc")) for _ in range(120)]
    texts += texts[20:30]
    rows = [(i // 2, t, "x") for i, t in enumerate(texts)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    want = []
    for doc_id, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        want.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert got == sorted(want)


def test_summary_names_the_run_with_most_periods(spark):
    first, second = "a b c d e f g h " * 3, "x y " * 12
    docs = spark.createDataFrame([(1, first + second), (2, second + "- " + second), (3, None)], "doc_id int, text string")
    one, two, three = run_summary(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 24, 24, 2, 12000)
    assert one.runs_sha256 == hashlib.sha256(b"0,24,8\n24,24,2\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d e f g h x y").hexdigest()
    assert (two.n_runs, two.start) == (2, 0)
    assert (three.n_runs, three.start, three.length, three.period, three.exponent_milli) == (0, *[None] * 4)
    assert three.runs_sha256 == three.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_summary(docs.limit(0)).count() == 0
