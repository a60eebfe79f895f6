"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation turns the vectors; each goes to the signed axis it then
lies nearest to. Rotations are products of sign flips and fast Hadamard
transforms. Several rotations make several tables. A query looks at more than
one axis per table, best first, and the vectors found there are compared with
it exactly, as products of matrices within a task.

The largest inner products are wanted, not the smallest angles, so a long vector
can be an answer at a wide angle. Vectors longer than most stand on several axes:
on each where they reach as far as a vector of usual length does on its nearest.

Buckets are cut into blocks of limited size on both sides, and each block of
vectors meets each block of queries, so a crowded axis becomes more tasks, not
a larger one. Of identical vectors only as many stand in the tables as an
answer can name.

Odd input: vectors that are null, zero or hold null or non-finite components
take no part, nor do rows without ``vec_id``. Of rows that share a ``vec_id``
the smallest vector counts. Only vectors of the same length are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved

BLOCK = 4096  # vectors or queries that meet at once
_PLACED = "table int, axis int, asks boolean, vec_id long, embedding array<{}>"


def rotate(vectors: np.ndarray, table: int, rounds: int = 3) -> np.ndarray:
    """The table's pseudo-random rotation of each row, padded to a power of two."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (rounds, size))
    for flip in signs:
        out *= flip
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            step *= 2
    return out


def _behind(vectors: np.ndarray, table: int) -> np.ndarray:
    """How far each row lies behind each signed axis; axis ``2 * i`` is the positive one of ``i``."""
    turned = rotate(vectors, table)
    return np.stack([-turned, turned], axis=2).reshape(len(turned), -1)


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and signed axes: for each row the ``count`` axes nearest to it."""
    axes = np.argsort(_behind(vectors, table), axis=1, kind="stable")[:, :count]
    return np.repeat(np.arange(len(axes)), axes.shape[1]), axes.ravel()


def reached_axes(vectors: np.ndarray, table: int, usual: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and signed axes: for each row the nearest axis, and more if it is longer than ``usual``."""
    behind = _behind(vectors, table)
    nearest = behind.argmin(axis=1)[:, None]
    shorter = np.fmin(1.0, usual / np.linalg.norm(vectors, axis=1))[:, None]
    reached = behind < np.take_along_axis(behind, nearest, 1) * shorter
    np.put_along_axis(reached, nearest, True, 1)
    return np.nonzero(reached)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (floats, or else doubles) of the rows that can take part, each id once."""
    kind = "array<float>" if rows.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    good = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    rows = rows.select("vec_id", F.col("embedding").cast(kind).alias("embedding")).where("vec_id is not null").where(good)
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20, tables: int = 16, probes: int = 20) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` largest inner products found per query.

    Queries are the rows of ``rows`` (``vec_id``, ``embedding``) for which
    ``is_query`` holds; a query does not find itself. Ties go to the smaller
    ``vec_id``.

    More ``tables`` and ``probes`` miss fewer neighbours and cost more. Where
    neighbours are hardly nearer than other vectors, as in small random
    collections, the defaults still find more than 99 % of them.
    """
    vectors = saved(usable_vectors(rows), "vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    usual = dict(vectors.groupBy(F.size("embedding")).agg(F.percentile_approx(length, 0.95)).collect())
    schema = _PLACED.format(vectors.schema["embedding"].dataType.elementType.simpleString())
    # Ties go to small ids: of identical vectors no answer names more than the first k besides the query.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    found = vectors.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).select("vec_id", "embedding", F.lit(False).alias("asks"))
    asking = vectors.where(is_query).select("vec_id", "embedding", F.lit(True).alias("asks"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch["embedding"]).to_numpy()
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            for size, ask in {*zip(sizes.tolist(), asks.tolist())}:
                rows = np.flatnonzero((sizes == size) & (asks == ask))
                for rows in np.split(rows, range(1024, len(rows), 1024)):
                    part = batch.take(pa.array(rows))
                    points = part["embedding"].flatten().to_numpy().astype(float).reshape(len(rows), size)
                    for table in range(tables):
                        at, axes = nearest_axes(points, table, probes) if ask else reached_axes(points, table, usual[size])
                        for start in range(0, len(at), BLOCK):
                            placed = part.take(pa.array(at[start : start + BLOCK]))
                            columns = [pa.array(np.full(len(placed), table, np.int32)), pa.array(axes[start : start + BLOCK].astype(np.int32)), placed["asks"]]
                            yield pa.RecordBatch.from_arrays([*columns, placed["vec_id"], placed["embedding"]], [c.split()[0] for c in schema.split(", ")])

    bucket = ["table", "axis", "size"]
    # Hashing twice is cheaper than storing a copy of a vector for each of its axes.
    placed = found.union(asking).mapInArrow(place, schema).withColumn("size", F.size("embedding"))
    blocks = lambda asks: F.ceil(F.count_if(F.col("asks") == asks) / BLOCK).cast("int")
    sizes = saved(placed.groupBy(*bucket).agg(blocks(False).alias("blocks"), blocks(True).alias("asked")).where("blocks > 0 and asked > 0"), "axis-sizes")
    mine = F.pmod(F.xxhash64("vec_id"), F.when(F.col("asks"), F.col("asked")).otherwise(F.col("blocks")))
    meets = F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), F.col("blocks")).otherwise(F.col("asked")) - 1))
    spread = placed.join(sizes, bucket).withColumn("mine", mine).withColumn("other", meets)
    pair = [F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)) for a, b in (("other", "mine"), ("mine", "other"))]

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        points = group["embedding"].combine_chunks()
        points = points.flatten().to_numpy().astype(float).reshape(len(group), -1)
        ids, asks = group["vec_id"].to_numpy(), group["asks"].to_numpy()
        order = np.argsort(ids, kind="stable")
        query, other = order[asks[order]], order[~asks[order]]
        near = _largest(points[query], ids[query], points[other], ids[other], k) if len(query) and len(other) else []
        kind = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))
        return pa.table({"query_id": pa.array(ids[query][: len(near)]), "near": pa.array(near, kind)})

    groups = spread.select(*bucket, pair[0].alias("block"), pair[1].alias("queries"), "asks", "vec_id", "embedding")
    near = groups.groupBy(*bucket, "block", "queries").applyInArrow(compare, "query_id long, near array<struct<score:double,vec_id:long>>")
    nearest_first = F.transform(F.flatten(F.collect_list("near")), lambda x: F.struct((-x["score"]).alias("far"), x["vec_id"].alias("vec_id")))
    best = near.groupBy("query_id").agg(F.sort_array(nearest_first).alias("ranked"))
    once = F.filter("ranked", lambda x, i: ~x.eqNullSafe(F.get("ranked", i - 1)))  # found in several buckets
    best = best.select("query_id", F.posexplode(F.slice(once, 1, k)).alias("rank", "x"))
    return best.select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", (-F.col("x.far")).alias("score"))


def _largest(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> list[list[dict]]:
    """Each query's ``k`` largest inner products; ``ids`` ascend, so ties keep the smaller ones."""
    out = []
    for start in range(0, len(queries), 256):
        rough = queries[start : start + 256] @ points.T
        rough[query_ids[start : start + 256, None] == ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rough), -np.inf)
        for query, products, bound in zip(queries[start:], rough, least):
            # The order of additions inside a matrix product may vary, so the last digits are computed again.
            near = np.flatnonzero((products >= bound - 1e-9 * max(1.0, abs(bound))) & (products > -np.inf))
            exact = (points[near] * query).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:k]
            out.append([{"score": s, "vec_id": i} for s, i in zip(exact[best].tolist(), ids[near[best]].tolist())])
    return out
