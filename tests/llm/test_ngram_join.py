"""Near duplicates in small and crowded tables, against comparisons pair by pair."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerline.llm import ngram_join
from ledgerline.llm.ngram_join import linked_pairs, near_duplicates, one_of_each

from . import plain

SCHEMA = "doc_id long, text string, text_key string"  # a column that is named like an inner one


def edited(rng, words, share):
    return " ".join(rng.choice(["x", "y"]) + str(rng.randrange(10**6)) if rng.random() < share else w for w in words)


def crowd(rng):
    """Made-up groups of edited copies whose similarity lies around the limit."""
    rows = []
    for length in (3, 12, 60, 400):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        rows += [edited(rng, base, rng.choice([0, 0.01, 0.03, 0.06])) for _ in range(45)]
    return [(i, text, None) for i, text in enumerate(rows)]


@pytest.mark.parametrize("size,percent", [(5, 80), (3, 90), (1, 67)])
def test_crowded_groups(spark, monkeypatch, size, percent):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 8)  # groups need several blocks
    rows = crowd(random.Random(size))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), size, percent)
    got = sorted(tuple(r) for r in got.select("doc_id", "n_shingles", "component_id").collect())
    assert got == sorted(plain.near_duplicates([r[:2] for r in rows], size, percent))


def test_odd_rows_and_one_of_each(spark):
    long = " ".join(f"a{i}" for i in range(30_000))
    rows = [(3, "one two", "k"), (1, "ONE\ttwo ", None), (None, "one two", None), (4, "", None), (5, None, None), (6, " \n", None),
            (7, long, None), (8, long + " b", None), (8, long + " b", None), (2, "three", None), (2, "four", None), (None, "five", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = near_duplicates(docs)
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in groups.collect()}
    assert found == {(3, 1, 1), (1, 1, 1), (None, 1, 1), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 29_996, 7), (8, 29_997, 7), (2, 1, 2), (None, 1, None)}
    kept = one_of_each(docs, groups)
    assert kept.columns == docs.columns
    assert sorted(map(repr, kept.select("doc_id", "text").collect())) == sorted(map(repr, docs.where("doc_id in (1, 2, 4, 5, 6, 7) or text = 'five'").select("doc_id", "text").collect()))
    empty = spark.createDataFrame([], SCHEMA)
    assert one_of_each(empty, near_duplicates(empty)).count() == 0


def test_overlaps_are_summed_over_fragments(monkeypatch):
    monkeypatch.setattr(ngram_join, "FRAGMENT_NGRAMS", 50)
    monkeypatch.setattr(ngram_join, "MATRIX_COLUMNS", 7)
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 64, 100, np.uint64)
    sets = [np.unique(np.concatenate([base[k:], rng.integers(0, 1 << 64, k, np.uint64)])) for k in (0, 5, 10, 30, 60)]
    assert {frozenset(p) for p in linked_pairs(sets, 90)} == {frozenset((0, 1))}  # 95 of 105; the next pair shares 90 of 110


def test_common_passages_don_t_bring_unrelated_texts_together(spark):
    rng = random.Random(4)
    passages = [" ".join(f"p{i}x{k}" for k in range(7)) for i in range(10)]
    words = lambda: " ".join(f"w{rng.randrange(10**7)}" for _ in range(30))
    docs = [(i, f"{words()} {rng.choice(passages)} {words()}") for i in range(4000)]
    docs += [(5000 + i, f"{docs[i][1]} more") for i in range(5)]
    assert ngram_join.clusters(spark.createDataFrame(docs, "doc_id long, text string"), 5, 80).select("set_id").distinct().count() == 10
