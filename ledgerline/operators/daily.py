"""Day and month-to-date reports, running totals and per-day analytics.

Slices are written as date comparisons (a single date, or a range from the
first of the month), so they prune and push down to stored fact files. Day
and month-to-date reports return no rows when their slice is empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import ratio, ratio_or_zero

D = "decimal(38,2)"


def _month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def day_slice(fact: DataFrame, d: dt.date) -> DataFrame:
    return fact.where(F.col("date") == F.lit(d))


def mtd_slice(fact: DataFrame, d: dt.date) -> DataFrame:
    """Rows from the first of d's month through d, both included."""
    return fact.where(F.col("date").between(F.lit(_month_start(d)), F.lit(d)))


def _bookings(cfg: ReportConfig) -> F.Column:
    return sum((F.col(s) for s in cfg.services), F.lit(0))


def day_kpis(fact: DataFrame, d: dt.date, cfg: ReportConfig) -> DataFrame:
    s = day_slice(fact, d)
    agg = s.groupBy("date").agg(
        F.sum("total_rev").cast(D).alias("revenue"),
        F.sum("walk_ins").cast("bigint").alias("walk_ins"),
        F.sum(_bookings(cfg)).cast("bigint").alias("conversions"),
    )
    return agg.select("date", "revenue", "walk_ins", "conversions", ratio_or_zero("revenue", "conversions").alias("avg_ticket"))


def day_by_centre(fact: DataFrame, d: dt.date, cfg: ReportConfig) -> DataFrame:
    s = day_slice(fact, d)
    cols = ["walk_ins", *cfg.services]
    agg = s.groupBy("ctr_id", "centre").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cols], F.sum("total_rev").cast(D).alias("total_rev")
    )
    return agg.select("ctr_id", "centre", *cols, "total_rev").orderBy(F.col("total_rev").desc(), F.col("ctr_id"))


def _service_rows(s: DataFrame, services: DataFrame, cfg: ReportConfig, keys: list[str]) -> DataFrame:
    from ledgerline.operators.services import service_totals_long

    return service_totals_long(s, services, cfg, keys)


def day_by_service(fact: DataFrame, d: dt.date, services: DataFrame, cfg: ReportConfig) -> DataFrame:
    s = day_slice(fact, d)
    return _service_rows(s, services, cfg, ["date"]).select(
        "service", "position", "revenue", "conversions", "avg_ticket"
    ).orderBy("position")


def mtd_kpis(fact: DataFrame, d: dt.date) -> DataFrame:
    s = mtd_slice(fact, d).withColumn("report_date", F.lit(d))
    agg = s.groupBy("report_date").agg(
        F.sum("total_rev").cast(D).alias("revenue"),
        F.sum("walk_ins").cast("bigint").alias("walk_ins"),
        F.count_distinct("date").alias("days"),
    )
    return agg.select(
        "report_date", "revenue", "walk_ins", "days",
        ratio("revenue", "days").alias("daily_avg"),
        F.date_format(F.col("report_date"), "MMMM yyyy").alias("caption"),
    )


def mtd_by_centre(fact: DataFrame, d: dt.date, cfg: ReportConfig) -> DataFrame:
    """Per-centre month-to-date sums; daily_avg divides by the slice's date count.

    The slice's date count is a scalar subquery, computed once.
    """
    s = mtd_slice(fact, d)
    days = s.agg(F.count_distinct("date")).scalar()
    cols = ["walk_ins", *cfg.services]
    agg = s.groupBy("ctr_id", "centre").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cols], F.sum("total_rev").cast(D).alias("revenue")
    )
    return agg.select(
        "ctr_id", "centre", *cols, "revenue", ratio("revenue", days).alias("daily_avg")
    ).orderBy(F.col("revenue").desc(), F.col("ctr_id"))


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per fact date over all centres."""
    return fact.groupBy("date", "year", "month_num").agg(F.sum("total_rev").cast(D).alias("revenue"))


def mtd_daily_revenue(fact: DataFrame, d: dt.date) -> DataFrame:
    return daily_revenue(mtd_slice(fact, d)).select("date", "revenue").orderBy("date")


def _month_window(*extra: str) -> Window:
    return Window.partitionBy(*extra, "year", "month_num").orderBy("date")


def mtd_cumulative(fact: DataFrame) -> DataFrame:
    """Running month-to-date revenue over all centres for every fact date.

    The window is partitioned by calendar month (at most 31 rows each).
    """
    w = _month_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily_revenue(fact).select("date", "revenue", F.sum("revenue").over(w).cast(D).alias("mtd_revenue")).orderBy("date")


def mtd_moving_average(fact: DataFrame) -> DataFrame:
    """Mean revenue of this and up to two preceding fact dates of the same month."""
    w = _month_window().rowsBetween(-2, Window.currentRow)
    avg3 = F.sum(F.col("revenue").cast("double")).over(w) / F.count("revenue").over(w)
    return daily_revenue(fact).select("date", "revenue", avg3.alias("avg3")).orderBy("date")


def centre_mtd_cumulative(fact: DataFrame) -> DataFrame:
    """Running month-to-date revenue per centre; windows hold one centre-month each."""
    w = _month_window("ctr_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return fact.select("date", "ctr_id", "total_rev", F.sum("total_rev").over(w).cast(D).alias("mtd_rev"))


def date_coverage(fact: DataFrame, cfg: ReportConfig) -> DataFrame:
    active = (F.col("walk_ins") > 0)
    for s in cfg.services:
        active = active | (F.col(s) > 0)
    return fact.groupBy("fiscal_year").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"),
        F.min(F.when(active, F.col("date"))).alias("active_first"),
        F.max(F.when(active, F.col("date"))).alias("active_last"),
    ).orderBy("fiscal_year")


def top_days_by_centre(fact: DataFrame, k: int = 3) -> DataFrame:
    """Each centre's k highest-revenue days per fiscal year, ties to the earlier date.

    ``row_number() <= k`` lets Spark apply a per-group limit before the shuffle.
    """
    w = Window.partitionBy("fiscal_year", "ctr_id").orderBy(F.col("total_rev").desc(), F.col("date").asc())
    ranked = fact.select("fiscal_year", "ctr_id", "date", "total_rev", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("fiscal_year", "ctr_id", F.col("rank").cast("int"), "date", "total_rev")


def revenue_anomaly_days(fact: DataFrame, lookback: int = 28, z_limit: float = 3.0) -> DataFrame:
    """Centre-days more than ``z_limit`` population standard deviations from the prior window.

    The window is partitioned by centre, so each task holds one centre's
    working days (a few hundred rows per fiscal year).
    """
    w = Window.partitionBy("ctr_id").orderBy("date").rowsBetween(-lookback, -1)
    x = F.col("total_rev").cast("double")
    s = fact.select(
        "ctr_id", "date", "total_rev",
        F.count(x).over(w).alias("n_prev"),
        F.avg(x).over(w).alias("mean28"),
        F.stddev_pop(x).over(w).alias("sd28"),
    )
    flagged = s.where(
        (F.col("n_prev") == lookback)
        & (F.col("sd28") > 0)
        & (F.abs(F.col("total_rev").cast("double") - F.col("mean28")) > z_limit * F.col("sd28"))
    )
    return flagged.select(
        "ctr_id", "date", "total_rev", "mean28", "sd28",
        ((F.col("total_rev").cast("double") - F.col("mean28")) / F.col("sd28")).alias("z"),
    )


def idle_centre_days(fact: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Idle days and the longest run of consecutive idle working days per centre-year.

    Runs are found with the difference of two row numbers (gaps and islands),
    over windows holding one centre-year each.
    """
    idle = F.col("walk_ins") == 0
    for s in cfg.services:
        idle = idle & (F.col(s) == 0)
    w_all = Window.partitionBy("fiscal_year", "ctr_id").orderBy("date")
    w_idle = Window.partitionBy("fiscal_year", "ctr_id", "idle").orderBy("date")
    marked = fact.select("fiscal_year", "ctr_id", "date", idle.alias("idle")).withColumn(
        "run", F.row_number().over(w_all) - F.row_number().over(w_idle)
    )
    # Both windows and both aggregations below cluster on (fiscal_year, ctr_id),
    # so the fact is shuffled once.
    runs = marked.groupBy("fiscal_year", "ctr_id", "idle", "run").agg(F.count(F.lit(1)).alias("len"))
    return runs.groupBy("fiscal_year", "ctr_id").agg(
        F.coalesce(F.sum(F.when(F.col("idle"), F.col("len"))), F.lit(0)).cast("bigint").alias("idle_days"),
        F.coalesce(F.max(F.when(F.col("idle"), F.col("len"))), F.lit(0)).cast("bigint").alias("longest_idle_run"),
    )


def approx_daily_revenue_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily revenue per centre-year.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side; with ``accuracy`` 10,000 the rank error is at most n/10,000.
    """
    x = F.col("total_rev").cast("double")
    q = F.percentile_approx(x, [0.5, 0.9], accuracy)
    agg = fact.groupBy("fiscal_year", "ctr_id").agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
    return agg.select("fiscal_year", "ctr_id", "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
