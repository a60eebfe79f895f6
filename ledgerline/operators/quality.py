"""Data-quality checks on the raw tables: validation reasons and dimension issues.

Validation rules (first matching reason wins):

* visits: 'null_time' when visited_at is null; 'unknown_centre' when ctr_id is
  null or not exactly a centre id (case and spaces count);
* conversions: 'unknown_centre' as above; 'unknown_service' when service is
  null or not exactly a catalogue code.

Rows that are equal in visit_id (visits) or in (conv_id, updated_at)
(conversions) are exact copies, so distinct rows are counted by those keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.activity import centre_ids, service_codes
from ledgerline.operators.joins import flag_found


def visit_reasons(visits: DataFrame, centres: DataFrame) -> DataFrame:
    """Visits with ``reason``: null for good rows, else the first validation failure."""
    flagged = flag_found(visits, "ctr_id", centre_ids(centres), "centre_ok", ["visit_id"])
    reason = F.when(F.col("visited_at").isNull(), "null_time").when(~F.col("centre_ok"), "unknown_centre")
    return flagged.withColumn("reason", reason).drop("centre_ok")


def conversion_reasons(conversions: DataFrame, centres: DataFrame, services: DataFrame) -> DataFrame:
    spread = ["conv_id", "updated_at"]
    flagged = flag_found(conversions, "ctr_id", centre_ids(centres), "centre_ok", spread)
    flagged = flag_found(flagged, "service", service_codes(services), "service_ok", spread)
    reason = F.when(~F.col("centre_ok"), "unknown_centre").when(~F.col("service_ok"), "unknown_service")
    return flagged.withColumn("reason", reason).drop("centre_ok", "service_ok")


def _summary(spark: SparkSession, table: str, tagged: DataFrame, id_cols: list[str], reasons: list[str]) -> DataFrame:
    """Rows and ids per reason, plus 'repeated_copy' from per-row-key copy counts."""
    id0 = id_cols[0]
    per_row = tagged.groupBy(*id_cols).agg(F.count(F.lit(1)).alias("copies"), F.max("reason").alias("reason"))
    by_reason = (
        per_row.where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(id0).alias("ids"))
    )
    per_id = per_row.groupBy(id0).agg(F.sum(F.col("copies") - 1).alias("extra"))
    copies = per_id.agg(
        F.coalesce(F.sum("extra"), F.lit(0)).alias("rows"), F.count_if(F.col("extra") > 0).alias("ids")
    ).select(F.lit("repeated_copy").alias("reason"), "rows", "ids")
    spine = spark.createDataFrame([(r,) for r in reasons + ["repeated_copy"]], "reason string")
    got = by_reason.unionByName(copies)
    return spine.join(F.broadcast(got), "reason", "left").select(
        F.lit(table).alias("table_name"),
        "reason",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("ids"), F.lit(0)).cast("bigint").alias("ids"),
    )


def rejected_rows_summary(
    spark: SparkSession, visits: DataFrame, conversions: DataFrame, centres: DataFrame, services: DataFrame
) -> DataFrame:
    """Six rows: per table, rows and ids rejected for each reason, and repeated copies.

    For 'repeated_copy', rows = all rows − distinct rows and ids = the number
    of ids with an exact copy. Copies of a visit share one id, so a visit id
    with copies is counted once even when several versions exist.
    """
    v = visit_reasons(visits.select("visit_id", "ctr_id", "visited_at"), centres)
    c = conversion_reasons(conversions.select("conv_id", "updated_at", "ctr_id", "service"), centres, services)
    vs = _summary(spark, "visits", v, ["visit_id"], ["null_time", "unknown_centre"])
    cs = _summary(spark, "conversions", c, ["conv_id", "updated_at"], ["unknown_centre", "unknown_service"])
    return vs.unionByName(cs)


def centres_validate(centres: DataFrame) -> DataFrame:
    """Centres with missing or suspect attributes and the sorted list of issue codes.

    Shared names are found by aggregating per normalised name (trimmed,
    Unicode lower case) and joining the counts back, so a very common name
    does not put all its centres into one window partition.
    """
    norm = F.lower(F.regexp_replace(F.col("centre"), r"(?U)^\s+|\s+$", ""))
    named = centres.withColumn("_norm", norm)
    shared = named.groupBy("_norm").agg(F.count_distinct("ctr_id").alias("_ids"))
    j = named.join(shared, "_norm", "left")
    issues = F.array_compact(
        F.array(
            F.when(F.col("area").isNull(), F.lit("null_area")),
            F.when(F.col("area") == 0, F.lit("zero_area")),
            F.when(F.col("state").isNull(), F.lit("null_state")),
            F.when(F.col("centre").rlike(r"(?U)^\s|\s$"), F.lit("untrimmed_name")),
            F.when(F.col("_ids") > 1, F.lit("shared_name")),
        )
    )
    out = j.select("ctr_id", "centre", F.array_sort(issues).alias("issues"))
    return out.where(F.size("issues") > 0)
