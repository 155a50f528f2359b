"""Removal of repeated passages against a count of every run of bytes."""

import hashlib
import random
from collections import Counter

from airgrid.llm import repeated_text
from airgrid.llm.repeated_text import LENGTH, without_repeats


def expected(rows):
    texts = {i: (t or "").encode() for i, t in rows}
    runs = Counter(t[s:s + LENGTH] for t in texts.values() for s in range(len(t) - LENGTH + 1))
    out = set()
    for i, t in texts.items():
        gone = bytearray(len(t))
        for s in range(len(t) - LENGTH + 1):
            if runs[t[s:s + LENGTH]] > 1:
                gone[s:s + LENGTH] = b"\1" * LENGTH
        left = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.add((i, len(t), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return out


def corpus():
    """Random texts with shared passages of all lengths, overlaps, copies, runs of one letter and odd rows."""
    rng = random.Random(9)

    def prose(n):
        return "".join(rng.choices("abcdefg hij é", k=n))

    passages = [prose(n) for n in (150, 199, 200, 201, 260, 400, 900)]
    texts = [None, "", "short", "short", "x" * 199, "y" * 200, "z" * 201, "z" * 700, "ab" * 300]
    for _ in range(60):
        parts = [prose(rng.randrange(0, 300))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            start = rng.randrange(0, len(passage) // 2)
            parts += [passage[start:rng.randrange(start + 100, len(passage) + 101)], prose(rng.randrange(0, 40))]
        texts.append("".join(parts))
    return list(enumerate(texts + texts[20:25] + [passages[5] + prose(5) for _ in range(20)]))


def test_equals_brute_force(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("place", repeated_text.F.lit("x"))
    assert {tuple(r) for r in without_repeats(docs).collect()} == expected(rows)
    monkeypatch.setattr(repeated_text, "HEAD_SUFFIXES", 3)  # heads split over several slices
    assert {tuple(r) for r in without_repeats(docs).collect()} == expected(rows)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
