from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerline.llm import lexical_search
from ledgerline.llm.lexical_search import PostingList, Scale, best_documents, build_search_index, pack, search, unpack

from . import plain


def test_packed_integers():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**21, 2**31 - 1, 5])
    data, ends = pack(values)
    assert unpack(data).tolist() == values.tolist() and ends[-1] == len(data)


def made_up_texts(rng, n):
    """Words of very uneven frequency."""
    return [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.choice([1, 5, 40, 300]))) for _ in range(n)]


@pytest.mark.parametrize("shard_words,queries_at_once", [(1 << 20, 1000), (3000, 5)])
def test_same_as_scoring_every_document(spark, monkeypatch, shard_words, queries_at_once):
    monkeypatch.setattr(lexical_search, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", queries_at_once)
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    rng = random.Random(1)
    docs = list(enumerate(made_up_texts(rng, 400))) + [(7, "w1 w2"), (None, "W3 w4"), (None, "w3, w4"), (900, None), (901, " .")]
    docs += [(i, "w5 w6 é") for i in range(1000, 1030)]
    rng.shuffle(docs)
    items = list(enumerate(made_up_texts(rng, 20))) + [(3, "w5"), (50, "É é w6 w6"), (None, "w3"), (60, None), (61, "unheard")]
    index = build_search_index(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, term string")).cache()
    got = search(index, spark.createDataFrame(items, "item_id int, text string"), "item_id").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain.best_matches(docs, items, 10), key=repr)


def test_blocks_without_hope_stay_compressed():
    """Four documents have a rare word; one common word stands everywhere else too."""
    lengths = np.full(64 * 100, 10, np.int32)
    scale = Scale(len(lengths), 10 * len(lengths))

    def word(weight, docs):
        gaps = np.diff(docs, prepend=0)
        gaps[::64] = docs[::64]
        data, ends = pack(np.stack([gaps, np.ones(len(docs), int)], axis=1).ravel())
        bounds = np.array([(docs[min(i + 64, len(docs)) - 1], 1, 10, ends[2 * min(i + 64, len(docs)) - 1]) for i in range(0, len(docs), 64)], lexical_search._BOUND)
        return PostingList(weight, bounds.tobytes(), data.tobytes(), lengths, scale)

    rare, common = word(9000, np.array([5, 70, 700, 6000])), word(10, np.arange(len(lengths)))
    docs, _ = best_documents([common, rare], len(lengths), 3)
    assert docs.tolist() == [5, 70, 700]
    assert common.decompressed == 4


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(build_search_index(docs), items, "item_id").count() == 0
    assert search(build_search_index(items.withColumnRenamed("item_id", "doc_id")), items.where("false"), "item_id").count() == 0
