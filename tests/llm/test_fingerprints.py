"""Fingerprints: edited texts against plain Python, and likeness against what was changed."""

import hashlib
import random

from airgrid.llm.fingerprints import fingerprint, fingerprint_edits, likeness


def test_edits_equal_plain_python(spark):
    rng = random.Random(4)
    texts = [None, "", "é", "ab", "same text here", "same text here", "x" * 150_000] + [
        " ".join(rng.choices(["one", "two", "drei", "été"], k=rng.randrange(80))) for _ in range(200)]
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, part string")
    got = {r.doc_id: r for r in fingerprint_edits(docs.repartition(5)).collect()}
    order = sorted(zip(ids, texts), reverse=True)
    assert len(got) == len(order)
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after, r = text or "", after or "", got[doc_id]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == fingerprint(text).tobytes().hex()
        assert r.edited_fingerprint == fingerprint(edited).tobytes().hex()
        assert r.near_edited == likeness(fingerprint(text), fingerprint(edited))
        assert r.near_next == likeness(fingerprint(text), fingerprint(after))


def test_likeness_follows_changes():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(600)]
    text, other = " ".join(words), " ".join(rng.sample(words, 600))
    few, many = list(words), list(words)
    few[300] = "changed"
    many[100:400] = other.split()[:300]
    moved = " ".join(words[300:] + words[:300])
    a = fingerprint(text)
    near = [likeness(a, fingerprint(t)) for t in (text, " ".join(few), " ".join(many), other)]
    assert near[0] == 1 and near == sorted(near, reverse=True) and near[1] > 0.9 and near[3] < 0.5
    assert 0.5 < likeness(a, fingerprint(moved)) < 0.9  # the same k-mers in another order


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "abcd")], "doc_id long, text string")
    assert fingerprint_edits(docs).first().edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    assert fingerprint_edits(docs.limit(0)).count() == 0
