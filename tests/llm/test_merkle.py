from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import merkle
from ledgerline.llm.merkle import build_manifest, folded_root, missing_nodes, prove_rows
from ledgerline.llm.queries import document_proofs

from . import plain

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


@pytest.mark.parametrize("block_levels", [2, 10])
def test_made_up_documents(spark, scratch_dir, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)  # small blocks need nodes of each other
    rows = [(i, None if i % 5 == 0 else "s", ["en", "de", None][min(i % 7, 2)], i if i % 4 else None, "é\n" * (i % 3)) for i in range(60)]
    rows += [(900, "s", "fr", 1, "alone"), (None, "s", "de", 1, None), (None, "s", "de", 2, None), (3, "s", "de", 7, "again"), (3, "s", "de", 7, "again")]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch_dir}/documents.parquet")
    got = [tuple(r) for r in document_proofs(spark, scratch_dir).collect()]
    want = plain.merkle_proofs(rows)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert 0 < sum(not r[-1] for r in got) < 20


def test_some_rows_are_proved_with_few_nodes(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("x").alias("g"), F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("leaf"), F.lit(1).alias("proof"))
    manifest = build_manifest(rows, "leaf", "g", "doc_id")
    proved, proof = prove_rows(manifest, manifest.leaves.where("doc_id in (5, 6, 999)"), "leaf")
    assert proof != "proof" and proved.columns[:4] == rows.columns
    found = proved.select("doc_id", F.size(f"{proof}.steps").alias("n"), (folded_root(F.col("leaf"), F.col(f"{proof}.steps")) == F.col(f"{proof}.root")).alias("ok"))
    assert sorted(map(tuple, found.collect())) == [(5, 10, True), (6, 10, True), (999, 10, True)]


def test_missing_nodes_of_neighbours():
    assert [(level, x.tolist()) for level, x in missing_nodes(np.array([5, 6, 4]), 11)] == [(0, [7]), (1, []), (2, [0]), (3, [1])]


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert document_proofs(spark, scratch_dir).count() == 0
