"""Working-day calendar and fiscal period tags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.periods import period_columns
from ledgerline.operators.calendar import centre_day_grid, workday_calendar

from . import fixtures as fx


def test_working_days_per_month(spark):
    cal = workday_calendar(spark, ReportConfig(fiscal_years=(2025,)))
    rows = cal.groupBy("year", "month_num").count().orderBy("year", "month_num").collect()
    assert [r["count"] for r in rows] == [26, 27, 25, 27, 26, 26, 27, 25, 27, 27, 24, 26]
    assert cal.count() == 313
    assert cal.where(F.weekday("date") == 6).count() == 0


def test_period_tags(spark):
    df = spark.createDataFrame([(dt.date(2025, 4, 1),), (dt.date(2026, 3, 31),), (dt.date(2024, 3, 15),)], "date date")
    rows = df.withColumns(period_columns(F.col("date"))).orderBy("date").collect()
    assert [(r.fiscal_year, r.quarter, r.month_lbl) for r in rows] == [
        (2023, "Q4", "Mar-24"),
        (2025, "Q1", "Apr-25"),
        (2025, "Q4", "Mar-26"),
    ]


def test_grid_pairs_every_working_day_with_every_centre(spark):
    grid = centre_day_grid(fx.centres(spark), ReportConfig())
    assert grid.count() == 626 * 3
    assert grid.select("date").distinct().count() == 626


def test_non_contiguous_years(spark):
    cal = workday_calendar(spark, ReportConfig(fiscal_years=(2023, 2025)))
    years = sorted(r.fiscal_year for r in cal.select("fiscal_year").distinct().collect())
    assert years == [2023, 2025]
