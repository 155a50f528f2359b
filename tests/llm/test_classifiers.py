"""Quality and language models: accuracy on rows kept from training, and odd texts."""

import zlib

from airgrid.llm.language import document_languages, identify_languages, learn_languages
from airgrid.llm.quality import document_quality, drop_low_quality, folder_voters, learn_voters, score_quality

ODD = [(1, None), (2, ""), (3, " 12 !"), (4, "x" * 200_000), (5, "the"), (6, "the"), (7, "ÄÖ"), (8, "漢字")]


def test_quality_of_held_out_rows(spark, sf001):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = document_quality(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held = [r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth]
    assert len(held) > 50 and sum(held) / len(held) > 0.95


def test_language_of_held_out_rows(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_languages(spark, sf001).collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out and truth[r.doc_id]]
    assert len(held) > 100 and sum(held) / len(held) > 0.97


def test_odd_texts(spark, sf001):
    docs = spark.createDataFrame([(*r, "en") for r in ODD], "doc_id long, text string, score string")
    scores = {r.doc_id: r.score for r in score_quality(docs, folder_voters(spark, sf001)).collect()}
    assert len(scores) == len(ODD) and scores[1] == scores[2] and scores[5] == scores[6]
    train = spark.read.parquet(f"{sf001}/documents.parquet")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, learn_languages(train)).collect()}
    assert [i for i, lang in found.items() if lang == "und"] == [1, 2, 3]


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    none = docs.selectExpr("doc_id", "text", "cast(null as int) as label", "cast(null as string) as lang")
    assert learn_voters(none) is None and learn_languages(none) is None
    assert drop_low_quality(docs, None).count() == len(ODD)
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    assert score_quality(docs.limit(0), None).count() == identify_languages(docs.limit(0), None).count() == 0


def test_single_language(spark):
    docs = spark.createDataFrame([(1, "der die das", "de")], "doc_id long, text string, lang string")
    assert identify_languages(docs, learn_languages(docs)).first().lang_pred == "de"
