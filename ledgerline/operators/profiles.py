"""One profile per registered visitor: visits, centres, services bought and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import cents
from ledgerline.operators.activity import current_bookings, known_centres, service_codes
from ledgerline.operators.fact import price_map
from ledgerline.operators.ranking import group_rank_desc
from ledgerline.operators.visitors import registered_visits


def visitor_profiles(
    visits: DataFrame, conversions: DataFrame, centres: DataFrame, services: DataFrame, prices: DataFrame, cfg: ReportConfig
) -> DataFrame:
    """Profiles with a rank by revenue; ties share a rank.

    A booking belongs to the visitor whose visit led to it. Visits meet their
    bookings by visit id, are summed per visitor and centre, then per visitor,
    so even a visitor with very many visits is summed in parts. ``prices`` are
    those of the base scenario.
    """
    sold = [f"{s}_sold" for s in cfg.services]
    booked = current_bookings(conversions, ("visit_id", "service", "status")).where((F.col("status") == "booked") & F.col("visit_id").isNotNull())
    booked = booked.join(service_codes(services), "service", "left_semi").groupBy("visit_id")
    booked = booked.agg(*[F.count_if(F.col("service") == s).alias(c) for s, c in zip(cfg.services, sold)])
    seen = known_centres(registered_visits(visits, cfg), centres).dropDuplicates(["visit_id"])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    by_centre = seen.join(booked, "visit_id", "left").groupBy("visitor_id", "ctr_id").agg(
        F.count(F.lit(1)).alias("visits"), F.min("date").alias("first_visit"), F.max("date").alias("last_visit"), *map(total, sold)
    )
    per = by_centre.groupBy("visitor_id").agg(
        F.sum("visits").alias("visits"), F.min("first_visit").alias("first_visit"), F.max("last_visit").alias("last_visit"),
        F.count(F.lit(1)).alias("centres"), F.min_by("ctr_id", F.struct(-F.col("visits"), "ctr_id")).alias("main_ctr_id"), *map(total, sold),
    )
    price = price_map(prices)
    bought = F.array_compact(F.array(*[F.when(F.col(c) > 0, F.lit(s)) for s, c in zip(cfg.services, sold)]))
    revenue = sum((F.coalesce(F.col(c) * F.try_element_at(price, F.lit(s)), F.lit(0)) for s, c in zip(cfg.services, sold)), F.lit(0))
    columns = ["visitor_id", "visits", "first_visit", "last_visit", "centres", "main_ctr_id"]
    profiles = per.select(
        *columns, sum(map(F.col, sold), F.lit(0)).cast("bigint").alias("bookings"), F.array_sort(bought).alias("services"), cents(revenue).alias("revenue")
    )
    ranked = group_rank_desc(profiles, [], "revenue")
    return ranked.select(*columns, "bookings", "services", "revenue", F.col("rank").cast("bigint").alias("revenue_rank"))
