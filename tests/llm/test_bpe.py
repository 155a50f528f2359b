"""The encoder against the tokenizers library, and exact round trips."""

import hashlib
import random
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from airgrid.llm.bpe import codec, decode, document_tokens, encode, read_vocabulary, vocabulary_file

ODD = ["", " ", "  \n\n  x", "don't 'tis they'll WE'RE x's's", "a\x1cb\x85c　 d", "<|endoftext|>a<|endoftext|><|endo",
       "aaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 50, "é漢字🙂́ ½²", "\x00\x7f\xad\xa0", " " * 5000 + "x", "=" * 3000, "0" * 3000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_file())


def test_ids_equal_the_library(library):
    rng = random.Random(5)
    alphabet = "aeiou thnsr'\n\t.,!0123456789ABé漢🙂́\xa0"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(4000)]
    mine = codec(read_vocabulary())
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert mine.encode(text).tolist() == ids, text[:80]
        assert mine.decode(np.array(ids, int)) == library.decode(ids, skip_special_tokens=False) == text


def test_words_are_cut_alike_at_every_character(library):
    mine = codec(read_vocabulary())
    points = [chr(c) for c in range(0x3400) if not 0xD800 <= c < 0xE000] + [chr(c) for c in range(0xF900, sys.maxunicode, 97)]
    text = "".join(f"a{c}1 {c}{c}" for c in points)
    assert mine.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_invalid_bytes_decode_as_the_library_does(library):
    mine, rng = codec(read_vocabulary()), random.Random(2)
    for _ in range(500):
        ids = rng.choices(range(50257), k=8) + rng.choices(range(256), k=5)
        assert mine.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_tables(spark, tiny, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, None])], "doc_id long, text string, ids string")
    back = {r.doc_id: r.text for r in decode(encode(docs)).collect()}
    assert back == dict(enumerate([*ODD, ""]))
    assert encode(docs.limit(0)).count() == 0
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = document_tokens(spark, tiny).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
