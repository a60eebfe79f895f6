"""Working-day calendar, fiscal tags and the centre × working-day grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.periods import is_working_day, period_columns


def _all_days(cfg: ReportConfig) -> F.Column:
    last = F.date_sub(F.lit(cfg.end_day), 1)
    return F.explode(F.sequence(F.lit(cfg.first_day), last))


def workday_calendar(spark: SparkSession, cfg: ReportConfig) -> DataFrame:
    """One row per working day of the configured fiscal years, with period tags.

    Its size is bounded by the configuration (at most 366 rows per fiscal
    year), so it is safe to broadcast.
    """
    days = spark.range(1).select(_all_days(cfg).alias("date"))
    return days.where(is_working_day(F.col("date"), cfg)).withColumns(
        period_columns(F.col("date"), cfg.fiscal_start_month)
    )


def centre_day_grid(centres: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Every working day paired with every centre and its attributes.

    Generated per centre row with ``explode`` rather than joined, so each
    centre partition expands locally and nothing is shuffled or broadcast.
    """
    return (
        centres.select("ctr_id", "centre", "state", "area", _all_days(cfg).alias("date"))
        .where(is_working_day(F.col("date"), cfg))
        .select("date", "ctr_id", "centre", "state", "area")
    )


def fiscal_periods(visits: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Fiscal tags of every distinct visit date, Sundays and off-year dates included."""
    dates = (
        visits.where(F.col("visited_at").isNotNull())
        .select(F.to_date("visited_at").alias("date"))
        .distinct()
    )
    return dates.withColumns(period_columns(F.col("date"), cfg.fiscal_start_month)).select(
        "date", "month_num", "year", "month_lbl", "quarter", "fiscal_year"
    )


def weekday_day_counts(spark: SparkSession, cfg: ReportConfig) -> DataFrame:
    """Number of working days per weekday (Monday = 0) in the fiscal years."""
    return (
        workday_calendar(spark, cfg)
        .groupBy(F.weekday("date").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("calendar_days"))
    )
