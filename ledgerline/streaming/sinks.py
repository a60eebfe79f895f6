"""Batch-tagged, replay-safe outputs for streaming queries.

Each micro-batch appends its rows tagged with ``batch_id`` below an output
folder. After a stop, Structured Streaming replays an uncommitted batch from
its checkpoint with the same id and the same input, so it appends the same
rows again; readers collapse rows by (``batch_id``, key), which makes every
result exactly-once without deleting or overwriting anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def tagged_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending (batch rows + batch_id) under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def read_tagged(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def latest_per_key(tagged: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """For update-mode outputs: each key's values from its highest batch id."""
    return tagged.groupBy(*key).agg(*[F.max_by(c, "batch_id").alias(c) for c in value_cols])
