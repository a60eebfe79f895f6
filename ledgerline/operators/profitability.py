"""Profit and loss, productivity ratios and headline figures.

All annual reports are keyed by fiscal year. Each fiscal year is charged one
full year of each centre's fixed cost. Aggregation always happens before a
join to the per-centre costs, so costs are never multiplied by day counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import margin_pct, margin_pct_or_zero, pct, ratio, ratio_or_zero

D = "decimal(38,2)"


def centre_totals(fact: DataFrame) -> DataFrame:
    """Revenue, walk-ins and the centre's own distinct trading dates per fiscal year."""
    return fact.groupBy("fiscal_year", "ctr_id", "centre").agg(
        F.sum("total_rev").cast(D).alias("revenue"),
        F.sum("walk_ins").cast("bigint").alias("walk_ins"),
        F.count_distinct("date").alias("days"),
    ).select("fiscal_year", "ctr_id", "centre", "revenue", "walk_ins", "days")


def centre_pnl(fact: DataFrame, costs: DataFrame) -> DataFrame:
    """Annual P&L per centre and fiscal year, highest revenue first."""
    annual = fact.groupBy("fiscal_year", "ctr_id").agg(F.sum("total_rev").cast(D).alias("annual_rev"))
    c = costs.select("ctr_id", "centre", "area", "annual_cost", "staff")
    out = annual.join(c, "ctr_id").withColumn("gp", (F.col("annual_rev") - F.col("annual_cost")).cast(D))
    return out.select(
        "fiscal_year", "ctr_id", "centre", "annual_rev", "area", "annual_cost", "staff", "gp",
        margin_pct("gp", "annual_rev").alias("gm"),
        ratio("annual_rev", "area").alias("r_sq"),
    ).orderBy(F.col("annual_rev").desc(), F.col("ctr_id").asc(), F.col("fiscal_year").asc())


def service_pnl(fact: DataFrame, costs: DataFrame, services: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Profit per fiscal year, centre and service; a centre's fixed cost is shared out by its bookings.

    A centre that sold nothing in a year charges all services alike.
    """
    sums = [F.sum(c).alias(c) for s in cfg.services for c in (s, f"{s}_rev")]
    yearly = fact.groupBy("fiscal_year", "ctr_id").agg(*sums).join(costs.select("ctr_id", "annual_cost"), "ctr_id")
    each = [F.struct(F.lit(s).alias("service"), F.col(s).cast("bigint").alias("bookings"), F.col(f"{s}_rev").cast(D).alias("revenue")) for s in cfg.services]
    sold = sum((F.col(s) for s in cfg.services), F.lit(0)).alias("sold")
    long = yearly.select("fiscal_year", "ctr_id", "annual_cost", sold, F.inline(F.array(*each))).join(services.select("service"), "service")
    share = F.when(F.col("sold") == 0, 1 / services.agg(F.count("*")).scalar()).otherwise(F.try_divide(F.col("bookings"), F.col("sold")))
    out = long.withColumn("cost", F.col("annual_cost").cast("double") * share).withColumn("gp", F.col("revenue").cast("double") - F.col("cost"))
    return out.select("fiscal_year", "ctr_id", "service", "bookings", "revenue", "cost", "gp", margin_pct("gp", "revenue").alias("gm"))


def total_annual_cost(costs: DataFrame) -> F.Column:
    """Sum of annual_cost over all centres, as a scalar subquery (nulls left out)."""
    return costs.agg(F.sum("annual_cost").cast(D)).scalar()


def total_monthly_cost(costs: DataFrame) -> F.Column:
    return costs.agg(F.sum("monthly_cost").cast(D)).scalar()


def executive_kpis(fact: DataFrame, costs: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Headline figures per fiscal year over all centres."""
    bookings = sum((F.col(s) for s in cfg.services), F.lit(0))
    yearly = fact.groupBy("fiscal_year").agg(
        F.sum("total_rev").cast(D).alias("revenue"),
        F.sum("walk_ins").cast("bigint").alias("walk_ins"),
        F.sum(bookings).cast("bigint").alias("conversions"),
        F.count_distinct("date").alias("n_dates"),
    )
    target = float(cfg.margin_target_pct)
    out = yearly.withColumn("cost", total_annual_cost(costs)).withColumn(
        "gp", (F.col("revenue") - F.col("cost")).cast(D)
    ).withColumn("gm", margin_pct_or_zero("gp", "revenue"))
    return out.select(
        "fiscal_year", "revenue", "cost", "gp", "gm", "walk_ins", "conversions",
        ratio_or_zero("revenue", "conversions").alias("avg_ticket"),
        ratio("revenue", "n_dates").alias("daily_rev"),
        (F.col("gm") - F.lit(target)).alias("gm_gap_pp"),
        (F.col("gp") > 0).alias("profitable"),
        (F.col("gm") >= F.lit(target)).alias("on_target"),
    ).orderBy("fiscal_year")


def quarterly_pnl(fact: DataFrame, costs: DataFrame) -> DataFrame:
    """Four quarter rows and an 'FY Total' row per fiscal year.

    The quarter totals come from one aggregation; the year row is a rollup
    level of the same aggregation. The fact is zero-filled on the calendar, so
    every quarter of a configured year is present.
    """
    q = fact.rollup("fiscal_year", "quarter").agg(
        F.sum("total_rev").cast(D).alias("revenue"), F.grouping("quarter").alias("is_total")
    ).where(F.col("fiscal_year").isNotNull())
    monthly = total_monthly_cost(costs)
    period = F.when(F.col("is_total") == 1, F.lit("FY Total")).otherwise(F.col("quarter"))
    months = F.when(F.col("is_total") == 1, F.lit(12)).otherwise(F.lit(3))
    out = q.select(
        "fiscal_year",
        period.alias("period"),
        F.coalesce(F.col("revenue"), F.lit(0).cast(D)).alias("revenue"),
        (monthly * months).cast(D).alias("cost"),
    ).withColumn("gp", (F.col("revenue") - F.col("cost")).cast(D))
    return out.withColumn("gm", margin_pct_or_zero("gp", "revenue")).orderBy("fiscal_year", "period")


def centre_efficiency(totals: DataFrame, costs: DataFrame) -> DataFrame:
    """Centre totals beside all cost columns, with cost and revenue ratios."""
    c = costs.drop("centre")
    j = totals.join(c, "ctr_id")
    return j.select(
        "fiscal_year", "ctr_id", "centre", "revenue", "walk_ins", "days", "area",
        "monthly_rent", "monthly_salary", "other_fixed", "monthly_cost", "annual_cost", "staff",
        ratio("annual_cost", "area").alias("cost_sq"),
        pct("annual_cost", "revenue").alias("cost_pct"),
        ratio("revenue", "area").alias("rev_sq"),
        ratio("revenue", "staff").alias("rev_mbr"),
        ratio("revenue", "walk_ins").alias("rev_wi"),
        ratio("revenue", "days").alias("rev_day"),
        margin_pct(F.col("revenue") - F.col("annual_cost"), "revenue").alias("gm"),
    )


def margin_bands(efficiency: DataFrame, cfg: ReportConfig, green: float | None = None, orange: float | None = None) -> DataFrame:
    """'green' at gm ≥ green threshold, 'orange' at ≥ orange, else (and for null) 'red'."""
    g = float(cfg.green_gm_pct if green is None else green)
    o = float(cfg.orange_gm_pct if orange is None else orange)
    band = F.when(F.col("gm") >= g, "green").when(F.col("gm") >= o, "orange").otherwise("red")
    return efficiency.select("fiscal_year", "ctr_id", "centre", "gm", band.alias("band"))


def key_insights(pnl: DataFrame, mix: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Best and worst centres by revenue and margin per fiscal year, and the core share.

    Ties go to the smallest ctr_id: each pick is a ``min_by`` over a struct of
    (signed metric, ctr_id); a null margin makes the whole struct null so it
    is never picked.
    """
    rev_neg = F.struct((-F.col("annual_rev")).alias("m"), F.col("ctr_id"))
    rev_pos = F.struct(F.col("annual_rev").alias("m"), F.col("ctr_id"))
    gm_neg = F.when(F.col("gm").isNotNull(), F.struct((-F.col("gm")).alias("m"), F.col("ctr_id")))
    gm_pos = F.when(F.col("gm").isNotNull(), F.struct(F.col("gm").alias("m"), F.col("ctr_id")))
    picks = pnl.groupBy("fiscal_year").agg(
        F.min_by("ctr_id", rev_neg).alias("top_rev_ctr"),
        F.min_by("annual_rev", rev_neg).alias("top_rev"),
        F.min_by("ctr_id", rev_pos).alias("low_rev_ctr"),
        F.min_by("gm", rev_pos).alias("low_rev_gm"),
        F.min_by("ctr_id", gm_neg).alias("top_gm_ctr"),
        F.min_by("ctr_id", gm_pos).alias("low_gm_ctr"),
    )
    core = mix.where(F.col("service") == cfg.core_service).select("fiscal_year", F.col("rev_share").alias("sa_share"))
    return picks.join(F.broadcast(core), "fiscal_year", "left").select(
        "fiscal_year", "top_rev_ctr", "top_rev", "low_rev_ctr", "low_rev_gm",
        "top_gm_ctr", "low_gm_ctr", "sa_share",
    ).orderBy("fiscal_year")


def state_centre_ranking(totals: DataFrame, centres: DataFrame) -> DataFrame:
    """Rank centres by revenue within their state; null states form one group.

    rank_in_state = 1 + the number of centres of the group with strictly more
    revenue (ties share a rank). Computed as a distributed rank: see
    ``ledgerline.operators.ranking.group_rank_desc``.
    """
    from ledgerline.operators.ranking import group_rank_desc

    st = totals.join(centres.select("ctr_id", "state"), "ctr_id")
    ranked = group_rank_desc(st, ["fiscal_year", "state"], "revenue")
    return ranked.select(
        "fiscal_year", "state", "ctr_id", "revenue",
        F.col("rank").cast("int").alias("rank_in_state"),
        F.col("group_size").alias("centres_in_state"),
    )


def state_pnl_rollup(pnl: DataFrame, centres: DataFrame) -> DataFrame:
    """Centre rows, state subtotals and a year total, from one rollup aggregation."""
    rows = pnl.select("fiscal_year", "ctr_id", "annual_rev", "annual_cost").join(
        centres.select("ctr_id", "state"), "ctr_id"
    )
    r = rows.rollup("fiscal_year", "state", "ctr_id").agg(
        F.sum("annual_rev").cast(D).alias("revenue"),
        F.sum("annual_cost").cast(D).alias("cost"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "centre").when(F.col("gid") == 1, "state").when(F.col("gid") == 3, "total")
    )
    return r.where(F.col("gid") < 7).select(
        "fiscal_year", level.alias("level"), "state", "ctr_id", "revenue", "cost",
        (F.col("revenue") - F.col("cost")).cast(D).alias("gp"),
    )


def fiscal_year_comparison(totals: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Each centre's revenue and walk-ins in the last two configured fiscal years."""
    prev, curr = sorted(cfg.fiscal_years)[-2:]
    fy = F.col("fiscal_year")
    w = totals.groupBy("ctr_id", "centre").agg(
        F.sum(F.when(fy == prev, F.col("revenue"))).cast(D).alias("rev_prev"),
        F.sum(F.when(fy == curr, F.col("revenue"))).cast(D).alias("rev_curr"),
        F.sum(F.when(fy == prev, F.col("walk_ins"))).cast("bigint").alias("wi_prev"),
        F.sum(F.when(fy == curr, F.col("walk_ins"))).cast("bigint").alias("wi_curr"),
    )
    return w.select(
        "ctr_id", "centre", "rev_prev", "rev_curr", "wi_prev", "wi_curr",
        (F.col("rev_curr") - F.col("rev_prev")).cast(D).alias("rev_change"),
        pct(F.col("rev_curr") - F.col("rev_prev"), "rev_prev").alias("rev_change_pct"),
        pct(F.col("wi_curr") - F.col("wi_prev"), "wi_prev").alias("wi_change_pct"),
    )


def break_even_ticket_size(fact: DataFrame, costs: DataFrame, prices: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Core ticket size at which a centre's actual bookings would cover its annual cost.

    units = Σ bookings × base price_fraction; break-even = annual_cost ÷ units.
    """
    frac = {
        r: F.col(f"pf_{r}") for r in cfg.services
    }
    per = fact.groupBy("fiscal_year", "ctr_id").agg(*[F.sum(s).alias(s) for s in cfg.services])
    pf = prices.where(F.col("scenario_id") == cfg.base_scenario).groupBy("scenario_id").agg(
        F.max("ticket_size").alias("ticket_size"),
        *[F.max(F.when(F.col("service") == s, F.col("price_fraction"))).alias(f"pf_{s}") for s in cfg.services],
    )
    units = sum((F.col(s).cast("double") * F.coalesce(frac[s], F.lit(0)).cast("double") for s in cfg.services), F.lit(0.0))
    j = per.withColumn("scenario_id", F.lit(cfg.base_scenario)).join(F.broadcast(pf), "scenario_id").join(
        costs.select("ctr_id", "annual_cost"), "ctr_id"
    )
    out = j.select(
        "fiscal_year", "ctr_id", units.alias("units"), "annual_cost",
        F.col("ticket_size").cast(D).alias("ticket_size"),
    ).withColumn("break_even_ticket", ratio("annual_cost", "units"))
    return out.withColumn(
        "headroom_pct",
        F.when(
            F.col("break_even_ticket").isNotNull(),
            (F.col("ticket_size").cast("double") - F.col("break_even_ticket")) / F.col("ticket_size").cast("double") * 100,
        ),
    )


def centre_cost_sensitivity(pnl: DataFrame, costs: DataFrame, rise_pct: float = 10.0) -> DataFrame:
    """Percentage points of gross margin that each centre-year loses when one kind of fixed cost rises."""
    parts = {"rent_pp": "monthly_rent", "salary_pp": "monthly_salary", "other_pp": "other_fixed"}
    j = pnl.select("fiscal_year", "ctr_id", "annual_rev", "gm").join(costs.select("ctr_id", *parts.values()), "ctr_id")
    loss = lambda c: F.when(F.col("gm").isNotNull(), 0 - ratio(F.col(c) * 12, "annual_rev") * rise_pct)
    return j.select("fiscal_year", "ctr_id", "gm", *[loss(c).alias(name) for name, c in parts.items()])
