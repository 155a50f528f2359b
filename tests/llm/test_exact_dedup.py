"""Exact duplicates against a brute-force grouping of small rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from airgrid.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

ROWS = [(5, "one two"), (3, "one  two"), (9, "o n e\ttwo\n"), (1, "other"), (2, None), (7, ""), (8, " \r\x0b\x0c"),
        (11, "é x"), (12, "éx"), (13, "x" * 50_000), (14, "x" * 50_000), (4, "One two"), (6, "other")]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        normal = (text or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"})
        groups.setdefault(normal, []).append((-len(text or ""), doc_id))
    out = set()
    for normal, members in groups.items():
        keep = min(members)[1]
        out |= {(d, keep, len(members), d == keep, hashlib.sha256(normal.encode()).hexdigest()) for _, d in members}
    return out


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.substring(F.md5(text), 1, 0)])
def test_groups_equal_brute_force_even_when_hashes_collide(spark, content_hash):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("content_hash", F.lit("mine"))
    got = exact_duplicates(docs, content_hash)
    assert {tuple(r) for r in got.collect()} == expected(ROWS)


def test_dropping_keeps_columns_and_one_row_of_each_group(spark):
    docs = spark.createDataFrame([(*r, "a") for r in ROWS], "doc_id long, text string, variant string")
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {keep for _, keep, *_ in expected(ROWS)}


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
