"""The whole pipeline over the smallest table."""

import corpus_pipeline
from airgrid.sources.tables import read_table


def test_stages_keep_clean_documents(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    good = {r.doc_id for r in read_table(spark, tiny, "labels").filter("quality = 1").collect()}
    bad = {r.doc_id for r in read_table(spark, tiny, "labels").filter("quality = 0").collect()}
    for name, function in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id: r.text for r in docs.collect()}
        docs = corpus_pipeline.stage(function(spark, docs, tiny), "test")
        after = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert after.keys() <= before.keys() and len(after) > len(before) / 2, name
        if name == "quality":
            assert good & before.keys() <= after.keys() and not bad & after.keys()
        if name == "personal data":
            assert after.keys() == before.keys()
            assert any("<EMAIL>" in t for t in after.values()) and not any("@mail" in t for t in after.values())
    packed = corpus_pipeline.run(spark, tiny)
    assert {r.doc_id for r in packed.collect()} == after.keys()
