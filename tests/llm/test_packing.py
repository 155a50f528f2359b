"""Packing: whole plans, near the bound, and pieces that join to each document's ids."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from airgrid.llm.bpe import vocabulary_file
from airgrid.llm.packing import best_fit, pack, plan_sequences


def size(plan):
    return sum(times for _, times in plan)


def test_plans_take_every_piece_and_reach_optimal_size():
    rng = random.Random(3)
    for _ in range(150):
        bins = [sorted(rng.sample(range(1, 40), rng.randrange(0, 4))) for _ in range(rng.randrange(1, 30))]
        pieces = Counter(b - a for cuts in bins for a, b in zip([0, *cuts], [*cuts, 40]))  # fills every bin exactly
        plan = plan_sequences(dict(pieces), 40)
        taken = Counter()
        for filling, times in plan:
            assert sum(filling) <= 40 and times > 0
            for n in filling:
                taken[n] += times
        assert taken == pieces
        assert len(bins) <= size(plan) <= min(size(best_fit(dict(pieces), 40)), len(bins) + 1)


def test_search_beats_best_fit():
    counts = {6: 1, 5: 2, 4: 1}  # best-fit puts 6 with 4 as well; these need the search
    assert size(plan_sequences(counts, 10)) == 2
    counts = {7: 2, 6: 2, 5: 2, 4: 2, 3: 4, 2: 1}
    assert size(plan_sequences(counts, 10)) == -(-sum(n * c for n, c in counts.items()) // 10)


def test_search_beats_best_fit_with_all_lengths():
    counts = {n: 41 if 150 <= n < 400 else 1 for n in range(1, 1025)}
    plan = plan_sequences(counts, 1024)
    taken = Counter()
    for filling, times in plan:
        assert sum(filling) <= 1024 and times > 0
        taken.update({n: times * filling.count(n) for n in set(filling)})
    assert taken == counts and size(plan) < size(best_fit(counts, 1024)) - 50


def test_larger_counts_need_no_more_sequences_for_their_size():
    rng = random.Random(5)
    counts = {n: rng.randrange(1, 12) for n in range(1, 1025)}
    least = size(plan_sequences(counts, 1024))
    for times in (4, 16):
        assert size(plan_sequences({n: c * times for n, c in counts.items()}, 1024)) <= times * least


def check_packing(rows, texts, capacity):
    library = Tokenizer.from_file(vocabulary_file())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == texts.keys()
    for doc_id, pieces in by_doc.items():
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for i, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (i, at) and (i == 0 or r.length == capacity)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_packed_rows(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").withColumnRenamed("source", "length")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = pack(docs).collect()
    n = check_packing(rows, texts, 1024)
    assert n <= size(best_fit(Counter(r.length for r in rows), 1024))


def test_odd_texts(spark):
    texts = dict(enumerate([None, "", "<|endoftext|>", " " * 3000, "a b " * 900, "same"] + ["same"] * 40))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert check_packing(pack(docs, 16).collect(), texts, 16) > 0
    assert pack(docs.limit(0)).count() == 0
