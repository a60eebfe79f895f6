"""The daily fact table, unit prices and the fixed-cost model.

The daily fact has one row per working day and centre: walk-ins, bookings per
service and revenue per service, zero-filled for idle centre-days, tagged with
calendar and fiscal periods. Every report reads it (or the same plan).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import cents
from ledgerline.functions.periods import is_working_day, period_columns, timestamp_in_fiscal_range
from ledgerline.operators.activity import service_codes
from ledgerline.operators.calendar import centre_day_grid
from ledgerline.sources.tables import Tables


def count_columns(cfg: ReportConfig) -> list[str]:
    return list(cfg.services)


def revenue_columns(cfg: ReportConfig) -> list[str]:
    return [f"{s}_rev" for s in cfg.services]


def fact_columns(cfg: ReportConfig) -> list[str]:
    return [
        "date", "fiscal_year", "month_num", "year", "month_lbl", "quarter",
        "ctr_id", "centre", "state", "area", "walk_ins",
        *count_columns(cfg), *revenue_columns(cfg), "total_rev",
    ]


def unit_prices(scenarios: DataFrame, scenario_rates: DataFrame) -> DataFrame:
    """Per scenario and service: unit price = ticket_size × price_fraction, plus the rate.

    Both inputs are small fixed planning tables; the planner broadcasts them
    when their measured size is under ``spark.sql.autoBroadcastJoinThreshold``
    and falls back to a shuffle join otherwise.
    """
    s = scenarios.select("scenario_id", "ticket_size")
    return scenario_rates.join(s, "scenario_id").select(
        "scenario_id",
        "service",
        "ticket_size",
        "price_fraction",
        "conversion_rate",
        (F.col("ticket_size") * F.col("price_fraction")).alias("unit_price"),
    )


def base_prices(tables: Tables, cfg: ReportConfig) -> DataFrame:
    return unit_prices(tables.scenarios, tables.scenario_rates).where(
        F.col("scenario_id") == cfg.base_scenario
    )


def price_map(prices: DataFrame) -> F.Column:
    """Unit price by service, as one value; ``prices`` are those of one scenario."""
    return prices.agg(F.map_from_entries(F.collect_list(F.struct("service", "unit_price")))).scalar()


def _day_bounds(col: str, days: tuple[dt.date, dt.date]) -> F.Column:
    """``col`` (a timestamp) falls on a day from days[0] through days[1]."""
    lo = dt.datetime.combine(days[0], dt.time())
    hi = dt.datetime.combine(days[1] + dt.timedelta(days=1), dt.time())
    return (F.col(col) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(col) < F.lit(hi).cast("timestamp_ntz"))


def walk_ins_by_centre_day(tables: Tables, cfg: ReportConfig, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Distinct visit ids per (date, ctr_id) over working days of the fiscal years.

    Unknown centre ids are not filtered here: the fact's left join onto the
    centre × day grid drops them, which saves joining the largest table to
    the centres. Spark plans the distinct count as two aggregations: the
    first is keyed on (date, ctr_id, visit_id) and spreads even the busiest
    centre across all reducers; the second only merges small partial counts.
    """
    v = tables.visits.select("visit_id", "ctr_id", "visited_at").where(
        timestamp_in_fiscal_range(F.col("visited_at"), cfg) & F.col("ctr_id").isNotNull()
    )
    if days:
        v = v.where(_day_bounds("visited_at", days))
    dated = v.withColumn("date", F.to_date("visited_at")).where(is_working_day(F.col("date"), cfg))
    return dated.groupBy("date", "ctr_id").agg(F.count_distinct("visit_id").alias("walk_ins"))


def booking_states_for_fact(conversions: DataFrame) -> DataFrame:
    """Latest version per booking, narrowed to what the fact needs.

    Only (ctr_id, service, booked flag, booking date) ride through the
    shuffle keyed on conv_id. Most bookings have one version, so rows are
    dealt by booking first and sorted once, after the shuffle.
    """
    narrow = conversions.select(
        "conv_id",
        "updated_at",
        "ctr_id",
        "service",
        (F.col("status") == "booked").alias("is_booked"),
        F.to_date("booked_at").alias("date"),
    )
    latest = F.max_by(F.struct("ctr_id", "service", "is_booked", "date"), "updated_at").alias("cur")
    return narrow.repartition("conv_id").groupBy("conv_id").agg(latest).select("conv_id", "cur.*")


def price_bookings(books: DataFrame, prices: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Counted bookings (one row each, with date, ctr_id, service) → wide counts and amounts.

    Each booking carries the unit price of its service (a join against the
    price list, broadcast by the planner when small), so one aggregation gives
    both counts and exact revenue sums; revenue is rounded to cents later.
    """
    priced = books.join(prices.select("service", "unit_price"), "service", "left")
    aggs = []
    for s in cfg.services:
        is_s = F.col("service") == s
        aggs.append(F.count_if(is_s).alias(s))
        aggs.append(F.sum(F.when(is_s, F.col("unit_price"))).alias(f"{s}_amt"))
    return priced.groupBy("date", "ctr_id").agg(*aggs)


def price_counts(counts: DataFrame, prices: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Long counts (date, ctr_id, service, n) → the wide layout of ``price_bookings``."""
    priced = counts.join(prices.select("service", "unit_price"), "service", "left")
    aggs = []
    for s in cfg.services:
        is_s = F.col("service") == s
        aggs.append(F.coalesce(F.sum(F.when(is_s, F.col("n"))), F.lit(0)).cast("bigint").alias(s))
        aggs.append(F.sum(F.when(is_s, F.col("n") * F.col("unit_price"))).alias(f"{s}_amt"))
    return priced.groupBy("date", "ctr_id").agg(*aggs)


def bookings_by_centre_day(tables: Tables, cfg: ReportConfig, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Counted bookings and their revenue per (date, ctr_id), wide by service.

    As for walk-ins, unknown centres are dropped by the grid join rather than
    by a join of all booking states to the centres; the service check is a
    join to the small catalogue.

    No version is written before its booking date, so versions older than the
    first day wanted cannot be the current state of a booking that counts.
    That bound on ``updated_at`` reaches the Parquet scan.
    """
    first = dt.datetime.combine(days[0] if days else cfg.first_day, dt.time())
    cur = booking_states_for_fact(tables.conversions.where(F.col("updated_at") >= F.lit(first).cast("timestamp_ntz")))
    if days:
        cur = cur.where(F.col("date").between(F.lit(days[0]), F.lit(days[1])))
    books = cur.where(F.col("is_booked") & is_working_day(F.col("date"), cfg) & F.col("ctr_id").isNotNull())
    books = books.join(service_codes(tables.services), "service", "left_semi")
    return price_bookings(books.select("date", "ctr_id", "service"), base_prices(tables, cfg), cfg)


def assemble_fact(grid: DataFrame, walk: DataFrame, books: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Fact rows for the (date, ctr_id) keys of ``grid`` from per-key activity.

    ``walk`` has (date, ctr_id, walk_ins); ``books`` is ``price_bookings``
    output. Keys without activity get zeros.
    """
    joined = grid.join(walk, ["date", "ctr_id"], "left").join(books, ["date", "ctr_id"], "left")
    zero = F.lit(0).cast("decimal(38,2)")
    counts = {s: F.coalesce(F.col(s), F.lit(0)).cast("bigint") for s in cfg.services}
    revs = {f"{s}_rev": F.coalesce(cents(F.col(f"{s}_amt")), zero) for s in cfg.services}
    total = zero
    for r in revs.values():
        total = total + r
    cols = {
        **period_columns(F.col("date"), cfg.fiscal_start_month),
        "walk_ins": F.coalesce(F.col("walk_ins"), F.lit(0)).cast("bigint"),
        **counts,
        **revs,
        "total_rev": total.cast("decimal(38,2)"),
    }
    return joined.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in fact_columns(cfg)])


def daily_fact(tables: Tables, cfg: ReportConfig, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Build the daily fact from raw visits, booking versions and centres.

    Plan shape: the centre × working-day grid is generated per centre, then
    left-joined on (date, ctr_id) to the two pre-aggregated activity tables,
    which are already hash-partitioned on that key by their aggregations.
    ``days`` (first, last) builds only the rows of that date range, reading
    only the records that can affect it.
    """
    grid = centre_day_grid(tables.centres, cfg)
    if days:
        grid = grid.where(F.col("date").between(F.lit(days[0]), F.lit(days[1])))
    walk = walk_ins_by_centre_day(tables, cfg, days)
    return assemble_fact(grid, walk, bookings_by_centre_day(tables, cfg, days), cfg)


def centre_costs(centres: DataFrame, scenarios: DataFrame, cfg: ReportConfig, scenario_id: str | None = None) -> DataFrame:
    """Fixed monthly and annual cost per centre under one scenario (default: base).

    rent = area × rent_per_sqft (null area gives null rent and cost); salaries
    = manager + coaches × n_coaches + business developer + administrator;
    other = utilities + marketing + misc; staff = n_coaches + 3.
    """
    sid = scenario_id or cfg.base_scenario
    params = scenarios.where(F.col("scenario_id") == sid)
    costed = centres.withColumn("scenario_id", F.lit(sid)).join(params, "scenario_id")
    return costed.select("ctr_id", "centre", "area", *cost_columns()).select(
        "ctr_id", "centre", "area", "monthly_rent", "monthly_salary", "other_fixed",
        "monthly_cost", "annual_cost", "staff",
    )


def cost_columns() -> list[F.Column]:
    """Cost-model expressions over a row holding area and scenario cost fields."""
    d = "decimal(38,2)"
    rent = (F.col("area") * F.col("rent_per_sqft")).cast(d)
    salary = (
        F.col("mgr_salary") + F.col("coach_salary") * F.col("n_coaches")
        + F.col("bda_salary") + F.col("admin_salary")
    ).cast(d)
    other = (F.col("utilities") + F.col("marketing") + F.col("misc")).cast(d)
    monthly = (rent + salary + other).cast(d)
    return [
        rent.alias("monthly_rent"),
        salary.alias("monthly_salary"),
        other.alias("other_fixed"),
        monthly.alias("monthly_cost"),
        (monthly * 12).cast(d).alias("annual_cost"),
        (F.col("n_coaches") + 3).cast("int").alias("staff"),
    ]


def fact_long(fact: DataFrame, cfg: ReportConfig, keep: tuple[str, ...] = ("date", "ctr_id")) -> DataFrame:
    """One row per fact row and service: service, bookings, revenue.

    A per-row ``inline`` of an array of structs; no shuffle.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(s).alias("service"), F.col(s).alias("bookings"), F.col(f"{s}_rev").alias("revenue"))
            for s in cfg.services
        ]
    )
    return fact.select(*keep, F.inline(pairs))


def fact_service_long(fact: DataFrame, services: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Five rows per centre-day (one per catalogue service), zeros included."""
    pos = services.select("service", "position")
    return (
        fact_long(fact, cfg)
        .join(pos, "service")
        .select("date", "ctr_id", "service", "position", "bookings", "revenue")
    )
