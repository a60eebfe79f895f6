"""Session-level helpers: recommended settings and the shared work folder.

Broadcast policy. Joins against tables read from storage (centres, services,
scenarios) carry no broadcast hint: the planner broadcasts a side only when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive
execution re-checks with runtime sizes) and uses a shuffle join otherwise.
Explicit ``broadcast()`` is used only for tables whose row count is bounded by
the configuration, such as the working-day calendar or per-fiscal-year totals.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# runtime sizes, splits skewed join partitions and coalesces small shuffles.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session.

    Jobs that cut lineage or keep state write below it. The setting must name a
    folder every executor can reach (HDFS, object store or a shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder of ``work_root``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/ledgerline/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
