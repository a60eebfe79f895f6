"""Every past state of the daily fact, so a report can be repeated as it once stood.

A record is known from the day it was written. The history has one row per
centre-day and date on which its state changed; the latest row up to a date is
the centre-day's state at the end of that date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import cents
from ledgerline.functions.periods import is_working_day
from ledgerline.operators.activity import calendar_visits, known_centres, service_codes
from ledgerline.operators.calendar import centre_day_grid
from ledgerline.operators.fact import assemble_fact, base_prices, price_map
from ledgerline.sources.tables import Tables

D = "decimal(38,2)"


def _walk_in_changes(visits: DataFrame, cfg: ReportConfig) -> DataFrame:
    """New visits per centre-day and date of arrival."""
    v = calendar_visits(visits.select("visit_id", "ctr_id", "visited_at", "recorded_at"), cfg).dropDuplicates(["visit_id"])
    counted = v.groupBy("date", "ctr_id", F.to_date("recorded_at").alias("known_on")).agg(F.count(F.lit(1)).alias("walk_ins"))
    return counted.select("date", "ctr_id", "known_on", "walk_ins", *[F.lit(0).cast("bigint").alias(s) for s in cfg.services])


def _booking_changes(conversions: DataFrame, services: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Change of the counts of a centre-day on each date, as bookings come, move, end and return.

    A booking leaves the place it had at the end of the day before its new
    version, and takes the place of the last version of that day.
    """
    versions = conversions.select(
        "conv_id", "updated_at", F.to_date("updated_at").alias("known_on"),
        F.struct("ctr_id", "service", (F.col("status") == "booked").alias("booked"), F.to_date("booked_at").alias("date")).alias("place"),
    )
    daily = versions.repartition("conv_id").groupBy("conv_id", "known_on").agg(F.max_by("place", "updated_at").alias("place"))
    before = F.lag("place").over(Window.partitionBy("conv_id").orderBy("known_on"))
    moves = F.array(F.struct("place", F.lit(1).alias("n")), F.struct(F.col("before").alias("place"), F.lit(-1).alias("n")))
    placed = daily.withColumn("before", before).select("known_on", F.inline(moves)).select("known_on", "place.*", "n")
    counted = placed.where(F.col("booked") & is_working_day(F.col("date"), cfg) & F.col("ctr_id").isNotNull())
    counted = counted.join(service_codes(services), "service", "left_semi")
    counts = [F.coalesce(F.sum(F.when(F.col("service") == s, F.col("n"))), F.lit(0)).alias(s) for s in cfg.services]
    return counted.groupBy("date", "ctr_id", "known_on").agg(F.lit(0).cast("bigint").alias("walk_ins"), *counts)


def fact_history(tables: Tables, cfg: ReportConfig) -> DataFrame:
    """One row per centre-day and date ``known_on`` that changed its walk-ins or bookings."""
    measures = ["walk_ins", *cfg.services]
    changes = _walk_in_changes(tables.visits, cfg).unionByName(_booking_changes(tables.conversions, tables.services, cfg))
    daily = known_centres(changes.groupBy("date", "ctr_id", "known_on").agg(*[F.sum(m).alias(m) for m in measures]), tables.centres)
    changed = daily.where(F.greatest(*[F.abs(m) for m in measures]) > 0)
    so_far = Window.partitionBy("date", "ctr_id").orderBy("known_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changed.select("date", "ctr_id", "known_on", *[F.sum(m).over(so_far).cast("bigint").alias(m) for m in measures])
    amounts = _amounts(base_prices(tables, cfg), cfg)
    total = sum((F.coalesce(cents(a), F.lit(0)) for a in amounts.values()), F.lit(0))
    return states.withColumn("total_rev", total.cast(D))


def _amounts(prices: DataFrame, cfg: ReportConfig) -> dict[str, F.Column]:
    price = price_map(prices)
    return {s: F.col(s) * F.try_element_at(price, F.lit(s)) for s in cfg.services}


def fact_as_of(history: DataFrame, centres: DataFrame, prices: DataFrame, cfg: ReportConfig, day: dt.date) -> DataFrame:
    """The daily fact as it stood at the end of ``day``, from the stored history alone.

    ``prices`` are those of the base scenario.
    """
    state = F.max_by(F.struct("walk_ins", *cfg.services), "known_on").alias("state")
    latest = history.where(F.col("known_on") <= F.lit(day)).groupBy("date", "ctr_id").agg(state).select("date", "ctr_id", "state.*")
    books = latest.select("date", "ctr_id", *cfg.services, *[a.alias(f"{s}_amt") for s, a in _amounts(prices, cfg).items()])
    return assemble_fact(centre_day_grid(centres, cfg), latest.select("date", "ctr_id", "walk_ins"), books, cfg)
