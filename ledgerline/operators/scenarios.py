"""What-if analysis over the planning scenarios.

Scenarios change prices, conversion rates and fixed costs. Each operator
joins the fact, in long form (one row per service), to the scenario price
list on ``service``: every row meets exactly one price row per scenario, so
the fan-out equals the number of scenarios and no pairs are formed.

Rescaling and repricing are rounded per centre-day, so days cannot simply be
summed first. Instead the fact is first reduced to a histogram, the number of
days on which a centre had each booking count of a service: rounding depends
only on the count, so scaling the histogram gives the exact same sums with far
fewer rows than the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import margin_pct, ratio
from ledgerline.operators.fact import cost_columns, fact_long

D = "decimal(38,2)"
COST_FIELDS = ("rent_per_sqft", "mgr_salary", "coach_salary", "n_coaches", "bda_salary", "admin_salary",
               "utilities", "marketing", "misc")


def scenario_price_list(scenarios: DataFrame, scenario_rates: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per scenario and service: unit price, rate, base rate and the scenario's cost fields."""
    base = scenario_rates.where(F.col("scenario_id") == cfg.base_scenario).select(
        "service", F.col("conversion_rate").alias("base_rate")
    )
    s = scenarios.select("scenario_id", "ticket_size", *COST_FIELDS)
    return (
        scenario_rates.join(s, "scenario_id")
        .join(base, "service", "left")
        .select(
            "scenario_id", "service", "ticket_size", "price_fraction", "conversion_rate", "base_rate",
            (F.col("ticket_size") * F.col("price_fraction")).alias("unit_price"),
            *COST_FIELDS,
        )
    )


def _rescaled(count: F.Column, rate: F.Column, base_rate: F.Column) -> F.Column:
    """count × rate ÷ base_rate in exact decimals, rounded half to even."""
    return F.bround(F.try_divide(count.cast("decimal(20,0)") * rate, base_rate), 0)


def booking_histogram(fact: DataFrame, cfg: ReportConfig, keys: tuple[str, ...] = ("fiscal_year", "ctr_id", "area")) -> DataFrame:
    """Days per (keys, service, daily booking count), zero counts included.

    The result is hash-partitioned on ``ctr_id`` (a few dozen rows per centre
    and year), so later per-centre work, including a join to per-centre
    costs, needs no further shuffle.
    """
    long = fact_long(fact, cfg, keep=keys)
    hist = long.groupBy(*keys, "service", "bookings").agg(F.count(F.lit(1)).alias("days"))
    return hist.repartition("ctr_id")


def scenario_pnl(fact: DataFrame, scenarios: DataFrame, scenario_rates: DataFrame, cfg: ReportConfig) -> DataFrame:
    """P&L per scenario, fiscal year and centre with rescaled bookings and scenario costs."""
    prices = scenario_price_list(scenarios, scenario_rates, cfg)
    hist = booking_histogram(fact, cfg)
    j = hist.join(prices, "service")
    new_count = _rescaled(F.col("bookings"), F.col("conversion_rate"), F.col("base_rate"))
    day_rev = F.round(new_count * F.col("unit_price"), 2)
    agg = j.groupBy("scenario_id", "fiscal_year", "ctr_id").agg(
        F.sum(day_rev * F.col("days")).cast(D).alias("revenue"),
        F.max("area").alias("area"),
        *[F.max(c).alias(c) for c in COST_FIELDS],
    )
    costed = agg.select("scenario_id", "fiscal_year", "ctr_id", "revenue", *cost_columns())
    out = costed.select(
        "scenario_id", "fiscal_year", "ctr_id", "revenue", "annual_cost",
        (F.col("revenue") - F.col("annual_cost")).cast(D).alias("gp"),
    )
    return out.withColumn("gm", margin_pct("gp", "revenue"))


def daily_scenario_revenue(fact: DataFrame, scenarios: DataFrame, scenario_rates: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Each fact row's revenue under every scenario, rescaled as in ``scenario_pnl``, with the centre's annual cost.

    The planning tables become one list of scenarios; each fact row is repeated
    for them where it stands, without a shuffle.
    """
    terms = F.struct("unit_price", "conversion_rate", "base_rate")
    of_service = [F.max(F.when(F.col("service") == s, terms)).alias(s) for s in cfg.services]
    plans = scenario_price_list(scenarios, scenario_rates, cfg).groupBy("scenario_id").agg(*of_service, *[F.max(c).alias(c) for c in COST_FIELDS])
    plans = plans.agg(F.collect_list(F.struct("scenario_id", *cfg.services, *COST_FIELDS))).scalar()
    rows = fact.select("ctr_id", "month_num", "area", *cfg.services, F.explode(plans).alias("plan"))
    count = lambda s: _rescaled(F.col(s), F.col(f"plan.{s}.conversion_rate"), F.col(f"plan.{s}.base_rate"))
    revenue = sum((F.coalesce(F.round(count(s) * F.col(f"plan.{s}.unit_price"), 2), F.lit(0)) for s in cfg.services), F.lit(0))
    costed = rows.select("plan.scenario_id", "ctr_id", "month_num", revenue.cast("double").alias("revenue"), "area", *[f"plan.{c}" for c in COST_FIELDS])
    return costed.select("scenario_id", "ctr_id", "month_num", "revenue", *cost_columns()).select(
        "scenario_id", "ctr_id", "month_num", "revenue", F.col("annual_cost").cast("double").alias("annual_cost")
    )


def scenario_comparison(pnl: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Totals per scenario and fiscal year, and gross profit against the base scenario."""
    tot = pnl.groupBy("scenario_id", "fiscal_year").agg(
        F.sum("revenue").cast(D).alias("revenue"), F.sum("annual_cost").cast(D).alias("cost")
    ).withColumn("gp", (F.col("revenue") - F.col("cost")).cast(D))
    base = tot.where(F.col("scenario_id") == cfg.base_scenario).select("fiscal_year", F.col("gp").alias("base_gp"))
    return tot.join(F.broadcast(base), "fiscal_year", "left").select(
        "scenario_id", "fiscal_year", "revenue", "cost", "gp",
        margin_pct("gp", "revenue").alias("gm"),
        (F.col("gp") - F.col("base_gp")).cast(D).alias("gp_vs_base"),
    ).orderBy("fiscal_year", "scenario_id")


def price_services(fact: DataFrame, scenarios: DataFrame, scenario_rates: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Actual counts of each active centre-day repriced at every scenario's prices.

    The planning table becomes one row of prices per scenario; each fact row is
    repeated for them where it stands, without a shuffle.
    """
    active = None
    for s in cfg.services:
        active = (F.col(s) > 0) if active is None else active | (F.col(s) > 0)
    of_service = [F.max(F.when(F.col("service") == s, F.col("unit_price"))).alias(s) for s in cfg.services]
    by_scenario = scenario_price_list(scenarios, scenario_rates, cfg).groupBy("scenario_id").agg(*of_service)
    prices = by_scenario.agg(F.collect_list(F.struct("scenario_id", *cfg.services))).scalar()
    priced = fact.where(active).select("date", "ctr_id", *cfg.services, F.explode(prices).alias("price"))
    revenue = lambda s: F.coalesce(F.round(F.col(s) * F.col(f"price.{s}"), 2), F.lit(0)).cast(D).alias(f"{s}_rev")
    wide = priced.select("price.scenario_id", "date", "ctr_id", *map(revenue, cfg.services))
    total = sum((F.col(f"{s}_rev") for s in cfg.services), F.lit(0))
    return wide.withColumn("total_rev", total.cast(D))


def expected_conversions(
    fact: DataFrame, services: DataFrame, scenario_rates: DataFrame, cfg: ReportConfig, factor: float | F.Column = 1.0
) -> DataFrame:
    """Expected bookings per scenario, centre, month and service beside actual bookings.

    expected = max(0, round_half_even(walk_ins × conversion_rate × factor)),
    computed in exact decimals; ``factor`` may be a column of the monthly rows.
    """
    keys = ["ctr_id", "year", "month_num"]
    monthly = fact.groupBy(*keys).agg(
        F.sum("walk_ins").cast("bigint").alias("walk_ins"), *[F.sum(s).cast("bigint").alias(s) for s in cfg.services]
    )
    arr = F.array(*[F.struct(F.lit(s).alias("service"), F.col(s).alias("actual")) for s in cfg.services])
    long = monthly.select(*keys, "walk_ins", F.inline(arr))
    rates = scenario_rates.select("scenario_id", "service", "conversion_rate")
    svc = services.select("service")
    f = factor if isinstance(factor, F.Column) else F.lit(str(factor)).cast("decimal(12,6)")
    raw = F.col("walk_ins").cast("decimal(20,0)") * F.col("conversion_rate") * f
    expected = F.greatest(F.lit(0), F.bround(raw, 0)).cast("bigint")
    return long.join(svc, "service").join(rates, "service").select(
        "scenario_id", "ctr_id", "year", "month_num", "service", "walk_ins",
        expected.alias("expected"), "actual",
    )


def margin_goal_seek(
    fact: DataFrame,
    costs: DataFrame,
    scenarios: DataFrame,
    scenario_rates: DataFrame,
    cfg: ReportConfig,
    target_pct: float | None = None,
    lo: float = 1.0,
    hi: float = 5.0,
    step: float = 0.01,
) -> DataFrame:
    """Smallest uniform booking multiplier that lifts a centre-year's margin to target.

    A higher multiplier never lowers the margin, so the grid is searched by
    halving: nine exact evaluations for the default grid, each over the
    centre-year's histogram (at most one entry per service and working day).
    """
    target = float(cfg.margin_target_pct if target_pct is None else target_pct)
    first, last = round(lo / step), round(hi / step)
    base = scenario_price_list(scenarios, scenario_rates, cfg).where(F.col("scenario_id") == cfg.base_scenario)
    hist = booking_histogram(fact, cfg, keys=("fiscal_year", "ctr_id")).join(base.select("service", "unit_price"), "service", "left")
    sold = F.when((F.col("bookings") > 0) & F.col("unit_price").isNotNull(), F.struct("bookings", "days", "unit_price"))
    per_year = hist.groupBy("fiscal_year", "ctr_id").agg(F.collect_list(sold).alias("sold"))
    costed = per_year.join(costs.select("ctr_id", "annual_cost"), "ctr_id")

    def margin_at(k: Column) -> Column:
        m = k.cast("decimal(10,0)") * F.lit(str(step)).cast("decimal(10,4)")
        revenue_of = lambda x: F.round(F.bround(x["bookings"].cast("decimal(20,0)") * m, 0) * x["unit_price"], 2) * x["days"]
        revenue = F.aggregate("sold", F.lit(0).cast(D), lambda total, x: (total + revenue_of(x)).cast(D))
        # A list of one gives the sum a name, so that it is worked out once.
        return F.transform(F.array(revenue), lambda r: margin_pct(r - F.col("annual_cost"), r))[0]

    def halve(state: Column, _: Column) -> Column:
        """Keep the half of [low, high] with the smallest sufficient multiplier; past the grid if none is."""
        mid = F.floor((state["low"] + state["high"]) / 2).cast("int")
        enough = F.coalesce(margin_at(mid) >= target, F.lit(False))
        half = F.when(enough, F.struct(state["low"].alias("low"), mid.alias("high"))).otherwise(F.struct((mid + 1).alias("low"), state["high"].alias("high")))
        return F.when(state["low"] < state["high"], half).otherwise(state)

    grid = F.struct(F.lit(first).alias("low"), F.lit(last + 1).alias("high"))
    rounds = F.sequence(F.lit(1), F.lit((last + 1 - first).bit_length()))
    found = costed.withColumn("k", F.aggregate(rounds, grid, halve, lambda state: state["high"]))
    found = found.withColumn("k", F.when(F.col("k") <= last, F.col("k")))
    return found.select(
        "fiscal_year", "ctr_id",
        (F.col("k").cast("double") / round(1 / step)).alias("multiplier"),
        F.when(F.col("k").isNotNull(), margin_at(F.col("k"))).alias("gm_at"),
    )


def scenario_break_even(fact: DataFrame, scenarios: DataFrame, scenario_rates: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Core ticket size at which rescaled bookings cover a centre-year's cost, per scenario."""
    j = booking_histogram(fact, cfg).join(scenario_price_list(scenarios, scenario_rates, cfg), "service")
    count = _rescaled(F.col("bookings"), F.col("conversion_rate"), F.col("base_rate"))
    keys = ["scenario_id", "fiscal_year", "ctr_id"]
    sold = j.groupBy(*keys).agg(
        F.coalesce(F.sum(count * F.col("days") * F.col("price_fraction")), F.lit(0)).cast("double").alias("units"),
        *[F.max(c).alias(c) for c in ("area", "ticket_size", *COST_FIELDS)],
    )
    out = sold.select(*keys, "units", F.col("ticket_size").cast(D).alias("ticket_size"), *cost_columns())
    out = out.withColumn("break_even_ticket", ratio("annual_cost", "units"))
    headroom = ratio(F.col("ticket_size").cast("double") - F.col("break_even_ticket"), "ticket_size") * 100
    return out.select(*keys, "units", "annual_cost", "ticket_size", "break_even_ticket", headroom.alias("headroom_pct"))
