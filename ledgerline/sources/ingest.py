"""Validated ingestion of raw visit and booking-version files.

Each ingest reads a raw batch against its declared schema (a file with other
columns or types fails the job), tags every row with its first validation
failure, appends bad rows to a quarantine table and new good rows to a clean
table. Both targets are keyed, and rows whose key is already stored are not
appended again, so re-running a batch, or appending a batch that repeats
stored rows, leaves both tables unchanged.

Clean visits are partitioned by visit date and clean booking versions by
booking date, so downstream date filters prune whole folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ledgerline.operators.quality import conversion_reasons, visit_reasons
from ledgerline.schemas import CONVERSIONS, VISITS
from ledgerline.sources.tables import read_declared

CLEAN_VISITS = StructType(VISITS.fields + [StructField("visit_date", DateType(), True)])
CLEAN_CONVERSIONS = StructType(CONVERSIONS.fields + [StructField("booked_date", DateType(), True)])
QUARANTINE_VISITS = StructType(VISITS.fields + [StructField("reason", StringType(), True)])
QUARANTINE_CONVERSIONS = StructType(CONVERSIONS.fields + [StructField("reason", StringType(), True)])


@dataclass(frozen=True)
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table stored at ``path`` with ``schema``, or None when nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def last_number(stored: DataFrame, name: str) -> int:
    """The highest number in the ``<name>=<number>`` folders of a stored table, from its list of files; 0 without files."""
    return max((int(f.rpartition(f"/{name}=")[2].partition("/")[0]) for f in stored.inputFiles()), default=0)


def _append_new(
    spark: SparkSession, rows: DataFrame, path: str, schema: StructType, key: list[str], partition: str | None
) -> DataFrame:
    """Append rows whose key is not stored yet; return the stored table.

    Rows with the same key are copies and have the same date, so only the stored
    dates that occur in the batch are read. Partitioned output is
    range-partitioned on (partition column, key) first, so each task writes a
    contiguous run of dates (few files per date) and a busy date is split
    across tasks.
    """
    stored = read_stored(spark, path, schema)
    if stored is not None and partition:
        dates = [r[0] for r in rows.select(partition).distinct().collect()]  # at most the calendar's
        stored = stored.where(F.col(partition).isin(dates))
    new = rows if stored is None else rows.join(stored.select(*key), key, "left_anti")
    new = new.select(*[f.name for f in schema.fields])
    if partition:
        new = new.repartitionByRange(partition, *key)
    writer = new.write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path)


def ingest_visits(
    spark: SparkSession, raw_path: str, centres: DataFrame, clean_path: str, quarantine_path: str
) -> IngestResult:
    """Validate raw visits, quarantine bad rows and keep one clean row per visit id.

    Copies of a visit are identical rows, so one row per visit id is also one
    row per distinct row, in both outputs.
    """
    raw = read_declared(spark, raw_path, VISITS, "visits")
    tagged = visit_reasons(raw, centres)
    bad = tagged.where(F.col("reason").isNotNull()).dropDuplicates(["visit_id"])
    good = (
        tagged.where(F.col("reason").isNull())
        .drop("reason")
        .dropDuplicates(["visit_id"])
        .withColumn("visit_date", F.to_date("visited_at"))
    )
    quarantine = _append_new(spark, bad, quarantine_path, QUARANTINE_VISITS, ["visit_id"], None)
    clean = _append_new(spark, good, clean_path, CLEAN_VISITS, ["visit_id"], "visit_date")
    return IngestResult(clean, quarantine)


def ingest_conversions(
    spark: SparkSession,
    raw_path: str,
    centres: DataFrame,
    services: DataFrame,
    clean_path: str,
    quarantine_path: str,
) -> IngestResult:
    """Validate raw booking versions and keep each distinct (conv_id, updated_at) once.

    Visit ids are not checked and both statuses are kept: a cancellation is a
    valid version.
    """
    raw = read_declared(spark, raw_path, CONVERSIONS, "conversions")
    tagged = conversion_reasons(raw, centres, services)
    key = ["conv_id", "updated_at"]
    bad = tagged.where(F.col("reason").isNotNull()).dropDuplicates(key)
    good = (
        tagged.where(F.col("reason").isNull())
        .drop("reason")
        .dropDuplicates(key)
        .withColumn("booked_date", F.to_date("booked_at"))
    )
    quarantine = _append_new(spark, bad, quarantine_path, QUARANTINE_CONVERSIONS, key, None)
    clean = _append_new(spark, good, clean_path, CLEAN_CONVERSIONS, key, "booked_date")
    return IngestResult(clean, quarantine)
