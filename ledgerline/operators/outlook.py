"""What is still to come: the rest of the fiscal year, and revenue that later cancellations will take away."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import cents, margin_pct, ratio
from ledgerline.functions.periods import fiscal_year, is_working_day
from ledgerline.operators.activity import centre_ids, known_centres, service_codes
from ledgerline.operators.calendar import centre_day_grid
from ledgerline.operators.fact import bookings_by_centre_day
from ledgerline.sources.tables import Tables

D = "decimal(38,2)"
SETTLED = 90  # days after which a booking's state counts as final


def known_by(records: DataFrame, written_at: str, day: dt.date) -> DataFrame:
    """Records written up to the end of ``day``."""
    return records.where(F.col(written_at) < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz"))


def kept_shares(bookings: DataFrame) -> DataFrame:
    """Share of settled bookings that stood in the end, per service, age in days and status at that age.

    ``bookings`` has ``date, service`` and the sorted ``versions`` (updated_at,
    status) of each booking. Every status lasts for a span of ages. Only the
    ends of the spans are counted, so a booking gives two rows per version
    instead of one per day.
    """
    age = lambda version: F.datediff(F.to_date(version["updated_at"]), F.col("date"))
    final = F.try_element_at(F.filter("versions", lambda v: age(v) <= SETTLED), F.lit(-1))["status"]
    span = lambda v, i: F.struct(
        v["status"].alias("status"), F.greatest(age(v), F.lit(0)).alias("first"),
        F.least(F.coalesce(age(F.get("versions", i + 1)), F.lit(SETTLED)), F.lit(SETTLED)).alias("end"),
    )
    kept = F.coalesce((final == "booked").cast("int"), F.lit(0)).alias("kept")
    spans = bookings.select("service", kept, F.inline(F.transform("versions", span))).where("first < end")
    ends = F.array(F.struct(F.col("first").alias("age"), F.lit(1).alias("n")), F.struct(F.col("end").alias("age"), F.lit(-1).alias("n")))
    steps = spans.select("service", "status", "kept", F.inline(ends)).groupBy("service", "status", "age").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("kept")).alias("kept")
    )
    # At most 91 steps per service and status.
    steps = steps.groupBy("service", "status").agg(F.collect_list(F.struct("age", "n", "kept")).alias("steps"))
    ages = steps.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(SETTLED - 1))))
    until = lambda what: F.aggregate(F.filter("steps", lambda s: s["age"] <= F.col("age")), F.lit(0).cast("bigint"), lambda total, s: total + s[what])
    return ages.select("service", "status", "age", ratio(until("kept"), until("n")).alias("share"))


def cancellation_provision(
    conversions: DataFrame, centres: DataFrame, services: DataFrame, prices: DataFrame, cfg: ReportConfig, d: dt.date | None = None
) -> DataFrame:
    """Booked revenue per centre and month, and the part that later cancellations will take.

    Judged from what was known at the end of ``d``: a booking younger than 90
    days is worth its price times the share of older bookings of its service
    that were in the same state at the same age and stood after 90 days.
    ``prices`` are those of the base scenario.
    """
    day = d or cfg.report_date
    known = known_by(conversions, "updated_at", day).select("conv_id", "updated_at", "ctr_id", "service", "status", F.to_date("booked_at").alias("date"))
    bookings = known.groupBy("conv_id").agg(
        F.max_by(F.struct("ctr_id", "service", "status", "date"), "updated_at").alias("now"),
        F.array_sort(F.collect_set(F.struct("updated_at", "status"))).alias("versions"),
    ).select("now.*", "versions")
    counted = bookings.where(is_working_day(F.col("date"), cfg) & (F.col("date") <= F.lit(day)))
    counted = counted.join(service_codes(services), "service", "left_semi").join(centre_ids(centres), "ctr_id", "left_semi")
    counted = counted.withColumn("age", F.least(F.datediff(F.lit(day), "date"), F.lit(SETTLED)))

    this_year = fiscal_year(F.col("date"), cfg.fiscal_start_month) == fiscal_year(F.lit(day), cfg.fiscal_start_month)
    months = [F.year("date").alias("year"), F.month("date").alias("month_num")]
    groups = counted.where(this_year).groupBy("ctr_id", *months, "service", "status", "age").agg(F.count(F.lit(1)).alias("n"))
    shares = kept_shares(counted.where(F.col("age") == SETTLED))
    valued = groups.join(shares, ["service", "status", "age"], "left").join(prices.select("service", "unit_price"), "service", "left")
    booked, value = F.col("status") == "booked", F.col("n") * F.col("unit_price")
    share = F.coalesce("share", F.when(booked, 1.0).otherwise(0.0))
    per_month = valued.groupBy("ctr_id", "year", "month_num").agg(
        F.sum(F.when(booked, value)).alias("booked"), F.sum(value.cast("double") * share).alias("expected")
    )
    grid = centre_day_grid(centres, cfg).where(this_year & (F.col("date") <= F.last_day(F.lit(day))))
    grid = grid.select(fiscal_year(F.col("date"), cfg.fiscal_start_month).alias("fiscal_year"), "ctr_id", *months).distinct()
    out = grid.join(per_month, ["ctr_id", "year", "month_num"], "left")
    booked_rev, expected = F.coalesce("booked", F.lit(0)).cast(D), F.coalesce("expected", F.lit(0.0))
    return out.select(
        "fiscal_year", "ctr_id", "year", "month_num", booked_rev.alias("booked_rev"),
        F.round(expected, 2).alias("expected_rev"), F.round(booked_rev.cast("double") - expected, 2).alias("provision"),
    )


def _working_days(first: dt.date, last: dt.date, cfg: ReportConfig) -> int:
    return sum((first + dt.timedelta(days=i)).weekday() in cfg.working_weekdays for i in range((last - first).days + 1))


def fiscal_year_outlook(tables: Tables, costs: DataFrame, cfg: ReportConfig, d: dt.date | None = None) -> DataFrame:
    """Each centre's revenue and margin of the fiscal year of ``d``, projected from what was known at its end.

    Business is seasonal, so the rest of the year is not like the part behind.
    A centre's revenue to date grows by the factor by which last year's revenue
    over all centres grew from the same day to the year's end; without
    revenue last year, by the number of working days.
    """
    day = d or cfg.report_date
    year = day.year - (day.month < cfg.fiscal_start_month)
    before, first, end = (dt.date(y, cfg.fiscal_start_month, 1) for y in (year - 1, year, year + 1))
    known = tables.replace(conversions=known_by(tables.conversions, "updated_at", day))
    daily = bookings_by_centre_day(known, cfg, (before, day))
    revenue = sum((F.coalesce(cents(F.col(f"{s}_amt")), F.lit(0)) for s in cfg.services), F.lit(0))
    date, same_day = F.col("date"), F.add_months(F.lit(day), -12)
    parts = {"to_date": date >= F.lit(first), "last_year": date < F.lit(first), "last_year_to_date": (date < F.lit(first)) & (date <= same_day)}
    sums = [F.coalesce(F.sum(F.when(during, revenue)), F.lit(0)).cast(D).alias(name) for name, during in parts.items()]
    per_centre = known_centres(daily.groupBy("ctr_id").agg(*sums), tables.centres)
    season = per_centre.agg(ratio(F.sum("last_year"), F.sum("last_year_to_date"))).scalar()
    by_days = _working_days(first, end - dt.timedelta(days=1), cfg) / max(1, _working_days(first, day, cfg))
    to_date = F.coalesce("to_date", F.lit(0)).cast(D)
    out = costs.select("ctr_id", "annual_cost").join(per_centre, "ctr_id", "left").select(
        F.lit(year).alias("fiscal_year"), "ctr_id", to_date.alias("revenue_to_date"),
        (to_date.cast("double") * F.coalesce(season, F.lit(by_days))).alias("projected_rev"), "annual_cost",
    )
    gp = F.col("projected_rev") - F.col("annual_cost").cast("double")
    return out.withColumns({"projected_gp": gp, "projected_gm": margin_pct(gp, "projected_rev")})
