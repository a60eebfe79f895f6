"""Exact competition rank within groups that may be very large.

``Window.partitionBy(group).orderBy(value)`` sends a whole group to one task;
when one group holds a large share of all rows that task becomes the job.
Here the rank is computed as a distributed prefix sum instead:

1. count rows per (group, value) (map-side combined);
2. range-partition those counts in (group, value desc) order, so a large
   group is spread over many partitions in sorted chunks;
3. inside each chunk, a running count gives the rows ahead within the chunk;
   per-chunk totals (a table of at most partitions + groups rows) give the
   rows ahead in earlier chunks of the same group;
4. rank = 1 + rows ahead; rows join back on (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir


def group_rank_desc(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank`` (1 + rows of the group with a strictly greater value) and ``group_size``.

    Group columns may be null; nulls form one group. Ties share a rank and the
    next rank is skipped, as in SQL ``rank()``.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gs = [f"_g{i}" for i in range(len(group_cols))]
    renamed = df.select(*[F.col(c).alias(g) for c, g in zip(group_cols, gs)], F.col(value_col).alias("_v"))
    counts = renamed.groupBy(*gs, "_v").agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(g).asc_nulls_first() for g in gs] + [F.col("_v").desc()]
    chunks = (
        counts.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
    )
    # Both uses below must see the same chunks, so these are written once.
    ensure_checkpoint_dir(spark)
    chunks = chunks.checkpoint()
    w_local = Window.partitionBy("_pid", *gs).orderBy(F.col("_v").desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = chunks.withColumn("_ahead", F.coalesce(F.sum("_n").over(w_local), F.lit(0)))
    chunk_tot = chunks.groupBy("_pid", *gs).agg(F.sum("_n").alias("_cn"))
    w_prev = Window.partitionBy(*gs).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_tot.select(
        F.col("_pid").alias("_opid"),
        *[F.col(g).alias(f"_o{g}") for g in gs],
        F.coalesce(F.sum("_cn").over(w_prev), F.lit(0)).alias("_prev"),
        F.sum("_cn").over(Window.partitionBy(*gs)).alias("group_size"),
    )
    cond = local["_pid"] == offsets["_opid"]
    for g in gs:
        cond = cond & local[g].eqNullSafe(offsets[f"_o{g}"])
    ranked = local.join(offsets, cond).select(
        *gs, "_v", (F.col("_ahead") + F.col("_prev") + 1).alias("rank"), "group_size"
    )
    back = df.join(
        ranked,
        _on_cols(df, ranked, list(zip(group_cols, gs)) + [(value_col, "_v")]),
    )
    return back.drop(*gs, "_v")


def _on_cols(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    cond = None
    for lc, rc in pairs:
        e = left[lc].eqNullSafe(right[rc])
        cond = e if cond is None else cond & e
    return cond
