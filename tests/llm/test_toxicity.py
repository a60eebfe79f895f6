"""The offensive words and sentences are made up or mild, and serve the tests only."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm.queries import toxic_documents
from ledgerline.llm.toxicity import OffenceFinder, ToxicityModel, Transducer, compose, fit_toxicity, score_toxicity

from ..conftest import data_dir


@pytest.mark.parametrize("text,kinds", [
    ("What an idiot.", {"insult"}),
    ("You are such an IDIOT!", {"aimed insult"}),
    ("He is not an idiot", {"denied insult"}),
    ("No rain. An idiot spoke", {"insult"}),
    ("Not one of all the people here is an idiot", {"insult"}),
    ("She said you were idiots", {"reported insult"}),
    ("I will kill you", {"threat"}),
    ("Nobody will kill you", {"denied threat"}),
    ("To kill time", set()),
    ("An assumption, you ass", {"aimed insult"}),
    ("Assumptions", set()),
    ("A clown", set()),
    ("A clown. The clowns!", {"insult"}),
    ("", set()),
    (None, set()),
])
def test_clauses(text, kinds):
    assert OffenceFinder({"idiot": 1, "ass ": 1, "clow": 2}).kinds(text) == kinds


def test_composition_passes_symbols_on():
    double = Transducer("s", {("s", "a"): ("t", "b"), ("t", "a"): ("s", "c")})
    rename = Transducer("0", {("0", "b"): ("1", "x"), ("1", "c"): ("0", "y")})
    both = compose(double, rename, ["a", "z"])
    state, written = both.start, []
    for symbol in "azaa":
        state, out = both.step(state, symbol)
        written.append(out)
    assert written == ["x", "z", "y", "x"]


def test_word_beginnings_are_learned_and_found_in_new_words(spark):
    rng = np.random.default_rng(1)
    clean = lambda: " ".join("".join(rng.choice(list("abcdeimnorst"), 5)) for _ in range(12))
    docs = [(i, f"{clean()} grobul{'aeiou'[i % 5]}{i} {clean()}" if i % 4 == 0 else clean()) for i in range(400)] + [(None, None), (401, None), (402, ""), (9, "twice")]
    labels = [(i, int(i % 4 == 0), "x") for i in range(400)] + [(None, 1, "x"), (401, None, "x"), (402, 0, "x"), (7000, 1, "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int, doc string"))
    assert model.stems == {"grobul": 1}
    new = spark.createDataFrame([("a grobulix here", 1), ("nothing", 2), (None, 3), ("x" * 300_000 + " grobul", 4), ("nothing", 2)], "text string, toxicity int")
    scored, found = score_toxicity(new, model)
    assert scored.columns[:2] == new.columns
    assert sorted((r["toxicity"], r[found]["score"] > 0.7) for r in scored.collect()) == [(1, True), (2, False), (2, False), (3, False), (4, True)]


def test_without_rows_or_labels(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert isinstance(model, ToxicityModel) and model.stems == {}
    assert score_toxicity(docs, model)[0].count() == 0
    one = spark.createDataFrame([(1, "I will kill you")], docs.schema)
    assert 0 < score_toxicity(one, fit_toxicity(one, labels))[0].first()["toxicity"]["score"] < 1


def test_held_out_documents(spark):
    folder = data_dir("sf0.1")
    toxic = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = toxic_documents(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    held_out = [(toxic[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and r["doc_id"] in toxic]
    # About a tenth of the texts labelled toxic here are junk, such as one word repeated, without any offensive word.
    assert np.mean([p for t, p in held_out if t == 1]) > 0.85
    assert np.mean([p for t, p in held_out if t == 0]) < 0.01
