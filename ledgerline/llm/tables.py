"""Helpers the operators share: written intermediate tables and document keys."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


_SHIPPED: set[str] = set()
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, so their Python workers need no copy of their own."""
    if spark.sparkContext.applicationId not in _SHIPPED:
        package = Path(__file__).parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(spark.sparkContext.applicationId)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared folder and read it back.

    This cuts the lineage where a lost executor may not cost a second run of
    what came before, and it tells the planner the true size of the table, so
    only a side that is small enough is broadcast.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(texts: DataFrame) -> DataFrame:
    """Have Python workers of this session get fewer rows at once, as texts can be long.

    Each task holds a batch twice, in Spark and in its worker. A smaller setting
    of the session stays.
    """
    conf = texts.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_ROWS)) <= 1000:
        conf.set(_BATCH_ROWS, "1000")
    return texts


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def text_key(text: Column) -> Column:
    """Tells apart documents that share a ``doc_id`` or have none."""
    return F.xxhash64(text)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_document_facts(docs: DataFrame, facts: DataFrame, how: str) -> tuple[DataFrame, dict[str, str]]:
    """Join ``facts``, keyed by ``doc_id`` and ``text_key``, to the rows of ``docs``.

    All columns of ``docs`` stay as they are. Those of ``facts`` get names that
    ``docs`` doesn't use; the returned mapping tells them.
    """
    names = {c: unused(docs, f"_{c}") for c in facts.columns}
    facts = facts.select(*[F.col(c).alias(n) for c, n in names.items()])
    same = F.col("doc_id").eqNullSafe(F.col(names["doc_id"])) & (text_key(F.col("text")) == F.col(names["text_key"]))
    return docs.join(facts, same, how), names
