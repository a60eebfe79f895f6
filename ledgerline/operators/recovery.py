"""Repair of records whose centre id is missing or mistyped.

An unknown id becomes the one centre whose id is equal but for letter case and
surrounding white space. A booking version that stays unknown takes the centre
of its visit. Known ids never change, so a second repair changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import cents
from ledgerline.functions.periods import is_working_day
from ledgerline.operators.activity import centre_ids, service_codes
from ledgerline.operators.fact import price_map

D = "decimal(38,2)"


def _plain(ctr_id: Column) -> Column:
    return F.lower(F.regexp_replace(ctr_id, r"^\s+|\s+$", ""))


def unknown_centres(records: DataFrame, centres: DataFrame) -> DataFrame:
    """Records without a known centre, with ``new_ctr_id`` where the id can be told."""
    known = centre_ids(centres)
    lost = records.join(known, "ctr_id", "left_anti")
    alike = known.groupBy(_plain(F.col("ctr_id")).alias("plain")).agg(F.min("ctr_id").alias("new_ctr_id"), F.count(F.lit(1)).alias("n"))
    alike = alike.where("n = 1").select("plain", "new_ctr_id")
    return lost.withColumn("plain", _plain(F.col("ctr_id"))).join(alike, "plain", "left").drop("plain")


def centres_of_visits(versions: DataFrame, visits: DataFrame, unknown_visits: DataFrame, centres: DataFrame) -> DataFrame:
    """Fill the missing ``new_ctr_id`` of ``versions`` from their visits.

    Only visits that such a version names are looked up.
    """
    wanted = versions.where(F.col("new_ctr_id").isNull() & F.col("visit_id").isNotNull()).select("visit_id").distinct()
    good = visits.join(wanted, "visit_id", "left_semi").join(centre_ids(centres), "ctr_id", "left_semi").select("visit_id", "ctr_id")
    mended = unknown_visits.where("new_ctr_id is not null").join(wanted, "visit_id", "left_semi").select("visit_id", "new_ctr_id")
    found = good.union(mended).toDF("visit_id", "of_visit").dropDuplicates(["visit_id"])
    filled = F.coalesce("new_ctr_id", "of_visit")
    return versions.join(found, "visit_id", "left").withColumn("new_ctr_id", filled).drop("of_visit").select(*versions.columns)


def recovery_gains(
    fact: DataFrame, conversions: DataFrame, visits: DataFrame, versions: DataFrame, services: DataFrame, prices: DataFrame, cfg: ReportConfig
) -> DataFrame:
    """Walk-ins, bookings and revenue that repaired records add per fiscal year and centre.

    ``visits`` and ``versions`` are the repaired records with their
    ``new_ctr_id``. A repaired version adds a booking if it is the latest one.
    Revenue is worked out anew for the centre-days that gain bookings.
    """
    place = ["date", "ctr_id"]
    walk = visits.withColumn("date", F.to_date("visited_at")).groupBy("date", F.col("new_ctr_id").alias("ctr_id"))
    walk = walk.agg(F.count_distinct("visit_id").alias("new_walk_ins"))
    latest = conversions.join(versions.select("conv_id").distinct(), "conv_id", "left_semi").groupBy("conv_id").agg(F.max("updated_at").alias("updated_at"))
    booked = versions.dropDuplicates(["conv_id", "updated_at"]).join(latest, ["conv_id", "updated_at"], "left_semi")
    booked = booked.withColumn("date", F.to_date("booked_at")).where((F.col("status") == "booked") & is_working_day(F.col("date"), cfg))
    booked = booked.join(service_codes(services), "service", "left_semi").groupBy("date", F.col("new_ctr_id").alias("ctr_id"))
    booked = booked.agg(*[F.count_if(F.col("service") == s).alias(f"new_{s}") for s in cfg.services])

    price = price_map(prices)
    revenue = lambda s, n: F.coalesce(cents(n * F.try_element_at(price, F.lit(s))), F.lit(0))
    more = {s: F.coalesce(f"new_{s}", F.lit(0)) for s in cfg.services}
    gains = fact.select("fiscal_year", *place, *cfg.services).join(walk, place, "left").join(booked, place, "left")
    gains = gains.select(
        "fiscal_year", "ctr_id", F.coalesce("new_walk_ins", F.lit(0)).alias("walk_ins"), sum(more.values(), F.lit(0)).alias("bookings"),
        sum((revenue(s, F.col(s) + n) - revenue(s, F.col(s)) for s, n in more.items()), F.lit(0)).cast(D).alias("revenue"),
    )
    return gains.groupBy("fiscal_year", "ctr_id").agg(
        F.sum("walk_ins").cast("bigint").alias("walk_ins_added"), F.sum("bookings").cast("bigint").alias("bookings_added"),
        F.sum("revenue").cast(D).alias("revenue_added"),
    )
