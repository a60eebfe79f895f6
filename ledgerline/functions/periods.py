"""Calendar and fiscal-period column expressions.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig


def fiscal_year(date: Column, start_month: int = 4) -> Column:
    """Year of the most recent fiscal-year start on or before ``date``."""
    return F.year(F.add_months(date, -(start_month - 1))).cast("int")


def fiscal_quarter(date: Column, start_month: int = 4) -> Column:
    """'Q1'..'Q4' counted from the fiscal-year start month."""
    return F.concat(F.lit("Q"), F.quarter(F.add_months(date, -(start_month - 1))).cast("string"))


def month_label(date: Column) -> Column:
    """Three-letter English month, hyphen, two-digit year, e.g. 'Apr-25'."""
    return F.date_format(date, "MMM-yy")


def period_columns(date: Column, start_month: int = 4) -> dict[str, Column]:
    """The fiscal-period tags of a date, keyed by output column name."""
    return {
        "fiscal_year": fiscal_year(date, start_month),
        "month_num": F.month(date).cast("int"),
        "year": F.year(date).cast("int"),
        "month_lbl": month_label(date),
        "quarter": fiscal_quarter(date, start_month),
    }


def is_working_day(date: Column, cfg: ReportConfig) -> Column:
    """True when ``date`` is a working weekday inside the configured fiscal years.

    The range test is written on the date bounds so a filter built from it is
    pushed down to the Parquet scan.
    """
    in_range = (date >= F.lit(cfg.first_day)) & (date < F.lit(cfg.end_day))
    weekday_ok = F.weekday(date).isin(list(cfg.working_weekdays))
    years = sorted(set(cfg.fiscal_years))
    if years == list(range(years[0], years[-1] + 1)):
        return in_range & weekday_ok
    return in_range & weekday_ok & fiscal_year(date, cfg.fiscal_start_month).isin(years)


def timestamp_in_fiscal_range(ts: Column, cfg: ReportConfig) -> Column:
    """Bounds on a raw timestamp column that Parquet can use to skip row groups."""
    start = dt.datetime.combine(cfg.first_day, dt.time())
    end = dt.datetime.combine(cfg.end_day, dt.time())
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return year * 12 + month - 1
