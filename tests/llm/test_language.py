from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.language import CODES, TripleModel, fit_triple_model, identify_languages


def test_rare_languages_are_known(spark):
    rare = F.col("id") == 1234
    text = F.when(rare, "kaikki ihmiset syntyvät vapaina").otherwise("all human beings are born free")
    rows = spark.range(5000).select(text.alias("text"), F.when(rare, "fi").otherwise("en").alias("lang"))
    assert fit_triple_model(rows, train_rows=100).languages == ["en", "fi"]


def test_evidence_is_joined_by_bayes_rule(spark):
    """Every letter triple says "de" slightly more than "fr", so the text alone is German."""
    model = TripleModel(["de", "fr"], np.repeat(np.array([[-1.0], [-1.1], [-3.0]], np.float32), CODES, axis=1))
    rows = spark.createDataFrame([(1, "abcd", None, None), (2, "abcd", "FR-ca", None), (3, "abcd", None, "a.b.fr"), (4, "abcd", "fr", "a.b.fr"), (5, "abcd", "xx", None)], "id int, text string, markup string, site string")
    named, out = identify_languages(rows, model, declared="markup", host="site")
    got = {r["id"]: r[out] for r in named.collect()}
    text = np.exp(0.3 * 6 * np.array([-1.0, -1.1, -3.0]))  # four letters and two blanks: six triples
    german = 0.5
    for _ in range(4):  # the whole collection, the suffix, the domain and the host have the same two texts
        german = (2 + 20 * german) / 22
    address, markup = np.array([german, 1 - german, 0.01]), np.array([0.05, 0.9, 0.05])
    for row, weights in ((1, text), (2, text * markup), (3, text * address), (4, text * markup * address), (5, text)):
        assert got[row]["confidence"] == pytest.approx(weights.max() / weights.sum(), rel=1e-5)
        assert got[row]["lang"] == ["de", "fr", "und"][weights.argmax()] and got[row]["text_lang"] == "de"
    assert got[2]["lang"] == "fr"


def test_without_labels_nothing_is_known(spark):
    rows = spark.createDataFrame([(1, "some text", None, "a.b"), (2, None, "fr", None)], "id int, text string, lang string, host string")
    model = fit_triple_model(rows.withColumn("lang", F.lit(None).cast("string")))
    named, out = identify_languages(rows, model, declared="lang", host="host")
    assert {r[out]["lang"] for r in named.collect()} == {"und"}
    assert identify_languages(rows.where("false"), model, declared="lang", host="host")[0].count() == 0
