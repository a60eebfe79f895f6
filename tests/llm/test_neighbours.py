from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.neighbours import nearest_neighbours


def recall(spark, vectors):
    """The share of the true 20 nearest neighbours that every twentieth vector finds."""
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(rows, F.col("vec_id") % 20 == 0).collect()}
    products = vectors[::20] @ vectors.T
    products[np.arange(len(products)), np.arange(0, len(vectors), 20)] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, :20]
    return np.mean([(20 * q, i) in found for q, near in enumerate(nearest.tolist()) for i in near])


def directions(count):
    vectors = np.random.default_rng(1).standard_normal((count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hashing_finds_nearly_all_neighbours(spark):
    assert recall(spark, directions(2000)) > 0.98


def test_long_vectors_are_found_at_wide_angles(spark):
    vectors = directions(2000)
    vectors[1::100] *= 100
    assert recall(spark, vectors) > 0.99
