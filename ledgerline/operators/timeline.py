"""Profit and loss when prices or costs change during the year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import margin_pct
from ledgerline.operators.fact import cost_columns
from ledgerline.operators.scenarios import COST_FIELDS, scenario_price_list

D = "decimal(38,2)"

#: Scenario and the day from which it holds.
Timeline = tuple[tuple[str, dt.date], ...]
DEFAULT_TIMELINE: Timeline = (
    ("base", dt.date(2024, 4, 1)), ("loan_push", dt.date(2025, 1, 15)), ("membership_drive", dt.date(2025, 8, 15)),
)


def plan_in_force(day: Column, timeline: Timeline) -> Column:
    """The scenario with the latest start not after ``day``; null before the first."""
    plan = F.lit(None).cast("string")
    for scenario, start in sorted(timeline, key=lambda entry: entry[1]):
        plan = F.when(day >= F.lit(start), F.lit(scenario)).otherwise(plan)
    return plan


def dated_plan_pnl(
    fact: DataFrame, scenarios: DataFrame, scenario_rates: DataFrame, cfg: ReportConfig, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Monthly profit and loss per centre, each day priced by the plan then in force.

    A month is charged the fixed cost of the plan in force on its first day.
    The price list has one row per scenario, so no fact row is repeated.
    """
    of_service = [F.max(F.when(F.col("service") == s, F.col("unit_price"))).alias(f"{s}_price") for s in cfg.services]
    prices = scenario_price_list(scenarios, scenario_rates, cfg).groupBy("scenario_id").agg(*of_service)
    months = ["fiscal_year", "ctr_id", "year", "month_num"]
    days = fact.select(*months, "area", *cfg.services, plan_in_force(F.col("date"), timeline).alias("scenario_id"))
    revenue = sum((F.coalesce(F.round(F.col(s) * F.col(f"{s}_price"), 2), F.lit(0)) for s in cfg.services), F.lit(0))
    monthly = days.join(prices, "scenario_id", "left").groupBy(*months).agg(F.sum(revenue).cast(D).alias("revenue"), F.max("area").alias("area"))
    monthly = monthly.withColumn("scenario_id", plan_in_force(F.make_date("year", "month_num", F.lit(1)), timeline))
    costed = monthly.join(scenarios.select("scenario_id", *COST_FIELDS), "scenario_id", "left").select(*months, "revenue", *cost_columns())
    gp = (F.col("revenue") - F.col("monthly_cost")).cast(D)
    return costed.select(*months, "revenue", F.col("monthly_cost").alias("cost"), gp.alias("gp"), margin_pct(gp, "revenue").alias("gm"))
