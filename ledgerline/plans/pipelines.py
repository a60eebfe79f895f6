"""Ingestion and maintenance jobs that write tables, as (spark, data_dir) entry points.

Outputs go to a fresh folder below the session's shared work folder
(``spark.checkpoint.dir``); pass ``out_dir`` to write elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.config import DEFAULT_CONFIG, ReportConfig
from ledgerline.operators import fact as fact_ops
from ledgerline.operators import history, profiles, recovery
from ledgerline.plans.packs import store_fact, stored_or_built_fact
from ledgerline.session import new_run_dir
from ledgerline.sources.ingest import ingest_conversions, ingest_visits
from ledgerline.sources.tables import Tables


def visits_ingest(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Validate raw visits into a clean table (partitioned by visit date) and a quarantine."""
    out = out_dir or new_run_dir(spark, "visits_ingest")
    t = Tables.from_dir(spark, data_dir)
    res = ingest_visits(spark, t.path("visits"), t.centres, f"{out}/visits_clean", f"{out}/visits_quarantine")
    return res.clean


def conversions_ingest(
    spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Validate raw booking versions into a clean table (partitioned by booking date) and a quarantine."""
    out = out_dir or new_run_dir(spark, "conversions_ingest")
    t = Tables.from_dir(spark, data_dir)
    res = ingest_conversions(
        spark, t.path("conversions"), t.centres, t.services, f"{out}/conversions_clean", f"{out}/conversions_quarantine"
    )
    return res.clean


def daily_fact_table(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Build the daily fact and write it partitioned by fiscal year; returns the stored table."""
    c = cfg or DEFAULT_CONFIG
    out = out_dir or new_run_dir(spark, "daily_fact")
    return store_fact(fact_ops.daily_fact(Tables.from_dir(spark, data_dir), c), f"{out}/daily_fact", c)


def centre_costs_table(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Apply the base cost model to every centre and write the costs table."""
    c = cfg or DEFAULT_CONFIG
    out = out_dir or new_run_dir(spark, "centre_costs")
    t = Tables.from_dir(spark, data_dir)
    path = f"{out}/centre_costs"
    fact_ops.centre_costs(t.centres, t.scenarios, c).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fact_history_table(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Write every past state of the daily fact; ``history.fact_as_of`` rebuilds the fact of any date from it."""
    c = cfg or DEFAULT_CONFIG
    out = out_dir or new_run_dir(spark, "fact_history")
    states = history.fact_history(Tables.from_dir(spark, data_dir), c)
    return _stored(states.repartitionByRange("date", "ctr_id"), f"{out}/fact_history")


def visitor_profiles_table(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Write one profile per registered visitor."""
    c = cfg or DEFAULT_CONFIG
    out = out_dir or new_run_dir(spark, "visitor_profiles")
    t = Tables.from_dir(spark, data_dir)
    found = profiles.visitor_profiles(t.visits, t.conversions, t.centres, t.services, fact_ops.base_prices(t, c), c)
    return _stored(found, f"{out}/visitor_profiles")


def unknown_centre_recovery(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Repair missing and mistyped centre ids; return what each centre gains.

    Writes the repaired visits and booking versions with their old and new
    centre id, and those that stay unknown to tables of their own.
    """
    c = cfg or DEFAULT_CONFIG
    out = out_dir or new_run_dir(spark, "unknown_centre_recovery")
    t = Tables.from_dir(spark, data_dir)
    visits = recovery.unknown_centres(t.visits, t.centres)
    versions = recovery.centres_of_visits(recovery.unknown_centres(t.conversions, t.centres), t.visits, visits, t.centres)
    repaired = {}
    for name, records in (("visits", visits), ("conversions", versions)):
        records = records.withColumnRenamed("ctr_id", "old_ctr_id")
        repaired[name] = _stored(records.where("new_ctr_id is not null"), f"{out}/{name}_repaired")
        _stored(records.where("new_ctr_id is null").drop("new_ctr_id"), f"{out}/{name}_unknown")
    fact = stored_or_built_fact(t, c, None)
    return recovery.recovery_gains(fact, t.conversions, repaired["visits"], repaired["conversions"], t.services, fact_ops.base_prices(t, c), c)
