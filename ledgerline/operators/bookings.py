"""Booking-level analytics: cancellations, booking lag and unlinked bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import ratio
from ledgerline.functions.periods import fiscal_year
from ledgerline.operators.activity import counted_bookings, current_bookings, service_codes
from ledgerline.operators.joins import flag_found


def cancellation_by_service(conversions: DataFrame, services: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Bookings, cancellations and reinstatements per service and fiscal year of booking.

    Whether a booking was ever cancelled is computed in the same per-booking
    aggregation that picks its current version.
    """
    cur = current_bookings(
        conversions.select("conv_id", "service", "status", "booked_at", "updated_at"),
        ("service", "status", "booked_at"),
        with_history=True,
    )
    fy = fiscal_year(F.to_date("booked_at"), cfg.fiscal_start_month)
    counted = cur.join(service_codes(services), "service", "left_semi").withColumn("fiscal_year", fy).where(
        F.col("fiscal_year").isin(list(cfg.fiscal_years))
    )
    is_cancelled = F.col("status") == "cancelled"
    agg = counted.groupBy("fiscal_year", "service").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(is_cancelled).alias("cancelled"),
        F.count_if(F.col("ever_cancelled")).alias("ever_cancelled"),
        F.count_if((F.col("status") == "booked") & F.col("ever_cancelled")).alias("reinstated"),
    )
    return agg.withColumn("cancel_rate", ratio("cancelled", "bookings"))


def _visit_dates(visits: DataFrame) -> DataFrame:
    """One row per visit id with a visit time: (visit_id, visit_date)."""
    return (
        visits.where(F.col("visited_at").isNotNull() & F.col("visit_id").isNotNull())
        .select("visit_id", F.to_date("visited_at").alias("visit_date"))
        .dropDuplicates(["visit_id"])
    )


def booking_lag_by_service(
    visits: DataFrame, conversions: DataFrame, centres: DataFrame, services: DataFrame, cfg: ReportConfig
) -> DataFrame:
    """Distribution of calendar days from visit to booking, per service and fiscal year."""
    b = counted_bookings(conversions, centres, services, cfg, columns=("visit_id", "service")).where(
        F.col("visit_id").isNotNull()
    )
    j = b.join(_visit_dates(visits), "visit_id")
    return j.groupBy(
        fiscal_year(F.col("date"), cfg.fiscal_start_month).alias("fiscal_year"),
        "service",
        F.datediff(F.col("date"), F.col("visit_date")).cast("int").alias("lag_days"),
    ).agg(F.count(F.lit(1)).alias("bookings"))


def unlinked_bookings(
    visits: DataFrame, conversions: DataFrame, centres: DataFrame, services: DataFrame, cfg: ReportConfig
) -> DataFrame:
    """Counted bookings per centre-year with no visit id, or a visit id matching no visit.

    One lookup join against the distinct visit ids; bookings with a null
    visit id are salted so they do not pile up in one join partition
    (``ledgerline.operators.joins``).
    """
    b = counted_bookings(conversions, centres, services, cfg, columns=("visit_id", "ctr_id")).withColumn(
        "fiscal_year", fiscal_year(F.col("date"), cfg.fiscal_start_month)
    )
    ids = visits.select("visit_id")
    flagged = flag_found(b, "visit_id", ids, "seen", ["conv_id"])
    agg = flagged.groupBy("fiscal_year", "ctr_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("visit_id").isNull()).alias("no_visit"),
        F.count_if(F.col("visit_id").isNotNull() & ~F.col("seen")).alias("unmatched_visit"),
    )
    return agg.withColumn("unlinked_share", ratio(F.col("no_visit") + F.col("unmatched_visit"), "bookings"))
