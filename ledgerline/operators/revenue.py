"""Revenue by calendar month and fiscal quarter, per centre and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import pct
from ledgerline.functions.periods import month_index

D = "decimal(38,2)"
QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def monthly_by_centre(fact: DataFrame) -> DataFrame:
    """Revenue per centre and calendar month, in date order."""
    return (
        fact.groupBy("fiscal_year", "year", "month_num", "month_lbl", "quarter", "ctr_id", "centre")
        .agg(F.sum("total_rev").cast(D).alias("total_rev"))
        .orderBy("year", "month_num", "ctr_id")
    )


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month over all centres, in date order."""
    return (
        fact.groupBy("year", "month_num", "month_lbl")
        .agg(F.sum("total_rev").cast(D).alias("total_rev"))
        .orderBy("year", "month_num")
    )


def centre_monthly_series(monthly: DataFrame, ctr_id: str) -> DataFrame:
    """One centre's monthly revenue, matched exactly on ctr_id."""
    return (
        monthly.where(F.col("ctr_id") == F.lit(ctr_id))
        .select("year", "month_num", "month_lbl", "ctr_id", "total_rev")
        .orderBy("year", "month_num")
    )


def monthly_revenue_growth(totals: DataFrame) -> DataFrame:
    """Month-on-month growth over all centres.

    The previous month is found by an equi-join on a month index, so no
    unpartitioned window is needed.
    """
    cur = totals.select("year", "month_num", "total_rev", month_index(F.col("year"), F.col("month_num")).alias("mi"))
    prev = totals.select(
        (month_index(F.col("year"), F.col("month_num")) + 1).alias("mi"), F.col("total_rev").alias("prev_rev")
    )
    j = cur.join(prev, "mi", "left")
    return j.select(
        "year", "month_num", "total_rev", "prev_rev",
        pct(F.col("total_rev") - F.col("prev_rev"), "prev_rev").alias("growth_pct"),
    ).orderBy("year", "month_num")


def quarterly_by_centre(fact: DataFrame) -> DataFrame:
    """Revenue per fiscal year, fiscal quarter and centre."""
    return fact.groupBy("fiscal_year", "quarter", "ctr_id", "centre").agg(
        F.sum("total_rev").cast(D).alias("total_rev")
    ).select("fiscal_year", "quarter", "ctr_id", "centre", "total_rev")


def quarter_matrix(quarterly: DataFrame) -> DataFrame:
    """Centre × quarter revenue with the year total and its share of all centres.

    Quarters are pivoted with conditional sums in one aggregation. The
    per-year totals have one row per fiscal year and are broadcast.
    """
    zero = F.lit(0).cast(D)
    qcols = {
        q.lower(): F.coalesce(F.sum(F.when(F.col("quarter") == q, F.col("total_rev"))), zero).cast(D)
        for q in QUARTERS
    }
    m = quarterly.groupBy("fiscal_year", "ctr_id", "centre").agg(*[c.alias(n) for n, c in qcols.items()])
    m = m.withColumn("total", (F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4")).cast(D))
    year_tot = m.groupBy("fiscal_year").agg(F.sum("total").alias("year_total"))
    return (
        m.join(F.broadcast(year_tot), "fiscal_year")
        .select(
            "fiscal_year", "ctr_id", "centre", "q1", "q2", "q3", "q4", "total",
            pct("total", "year_total").alias("share_pct"),
        )
        .orderBy(F.col("total").desc(), F.col("ctr_id").asc(), F.col("fiscal_year").asc())
    )


def monthly_service_mix(fact: DataFrame, services: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Revenue, bookings and revenue share per service and calendar month."""
    from ledgerline.operators.services import service_totals_long

    return service_totals_long(fact, services, cfg, ["year", "month_num"]).select(
        "year", "month_num", "service", "revenue", F.col("conversions").alias("bookings"), "rev_share"
    ).orderBy("year", "month_num", "position")
