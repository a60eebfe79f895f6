"""Cost sensitivity, break-even and conversion by service; packs and refreshes without data."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_CONFIG, ReportConfig
from ledgerline.operators import profitability, scenarios, visitors
from ledgerline.operators.fact import centre_costs, daily_fact, unit_prices
from ledgerline.plans import packs
from ledgerline.plans.refresh import FactRefresh
from ledgerline.schemas import CONVERSIONS, VISITS
from ledgerline.sources.tables import Tables

from . import fixtures as fx
from .conftest import data_dir

DAY = dt.datetime(2025, 9, 15, 10)
LATER = [DAY + dt.timedelta(days=i) for i in range(3)]
# Made-up records: visit 1 is sent twice, visit 3 is on a Sunday, "A " is no centre.
VISIT_ROWS = [
    (1, "A", DAY, DAY, None, None), (1, "A", DAY, DAY, None, None), (2, "A", DAY, DAY, None, None),
    (3, "A", DAY - dt.timedelta(days=1), DAY, None, None), (4, "A ", DAY, DAY, None, None), (5, "B", DAY, DAY, None, None),
]
# Booking 10 stands, 11 is cancelled, 12 was cancelled and booked again, 13 has an unknown service.
BOOKING_ROWS = [
    (10, 1, "A", "sa", "booked", DAY, LATER[0], None),
    (11, 2, "A", "fl", "booked", DAY, LATER[0], None), (11, 2, "A", "fl", "cancelled", DAY, LATER[1], None),
    (12, 1, "A", "fl", "booked", DAY, LATER[0], None), (12, 1, "A", "fl", "cancelled", DAY, LATER[1], None),
    (12, 1, "A", "fl", "booked", DAY, LATER[2], None),
    (13, 5, "B", "xx", "booked", DAY, LATER[0], None),
]
ACTIVE = {("A", DAY.date(), 2, 1, 1, 160500), ("B", DAY.date(), 1, 0, 0, 0)}


def tables(spark):
    return Tables(
        spark, visits=spark.createDataFrame(VISIT_ROWS, VISITS), conversions=spark.createDataFrame(BOOKING_ROWS, CONVERSIONS),
        centres=fx.centres(spark), services=fx.services(spark), scenarios=fx.scenarios(spark), scenario_rates=fx.scenario_rates(spark),
    )


def active(fact):
    rows = fact.where("walk_ins > 0 or total_rev > 0").select("ctr_id", "date", "walk_ins", "sa", "fl", "total_rev").collect()
    return {(*r[:5], int(r[5])) for r in rows}


def test_fact_from_raw_records(spark):
    assert active(daily_fact(tables(spark), DEFAULT_CONFIG)) == ACTIVE
    assert active(daily_fact(tables(spark), DEFAULT_CONFIG, (DAY.date(), DAY.date()))) == ACTIVE


def test_conversion_by_service(spark):
    t = tables(spark)
    rows = visitors.visit_conversion_funnel_by_service(t.visits, t.conversions, t.centres, t.services, DEFAULT_CONFIG).collect()
    assert len(rows) == 10  # two centres with visits, five services
    converted = {(r.ctr_id, r.service, r.visits, r.converted_visits, r.conv_share) for r in rows if r.converted_visits}
    assert converted == {("A", "sa", 2, 1, 0.5), ("A", "fl", 2, 1, 0.5)}


def test_cost_sensitivity_and_scenario_break_even(spark):
    fact, cfg = fx.hand_fact(spark), DEFAULT_CONFIG
    costs = centre_costs(fx.centres(spark), fx.scenarios(spark), cfg)
    b = {r.ctr_id: r for r in profitability.centre_cost_sensitivity(profitability.centre_pnl(fact, costs), costs).collect()}["B"]
    # Centre B: revenue 1,986,000; monthly rent 60,000, salaries 280,000, other costs 45,000.
    assert [round(x, 4) for x in (b.rent_pp, b.salary_pp, b.other_pp)] == [-3.6254, -16.9184, -2.719]
    rates = fx.scenario_rates(spark)
    got = scenarios.scenario_break_even(fact, fx.scenarios(spark), rates, cfg)
    want = profitability.break_even_ticket_size(fact, costs, unit_prices(fx.scenarios(spark), rates), cfg)
    figures = lambda r: (round(r.units, 6), r.annual_cost, round(r.break_even_ticket, 4), round(r.headroom_pct, 6))
    by_centre = lambda df: {(r.fiscal_year, r.ctr_id): figures(r) for r in df.collect()}
    assert by_centre(got) == by_centre(want)


def test_smallest_uplift_that_reaches_the_margin(spark):
    costs = centre_costs(fx.centres(spark), fx.scenarios(spark), DEFAULT_CONFIG)
    annual = {r.ctr_id: r.annual_cost for r in costs.collect()}

    def margin(centre, k):
        days = [counts for _, c, _, *counts, _ in fx.HAND_ROWS if c == centre]
        revenue = sum(round(Fraction(n * k, 100)) * price for counts in days for n, price in zip(counts, fx.UNIT.values()))
        return float((revenue - annual[centre]) / revenue * 100)

    for target in (30.0, 55.0):
        got = scenarios.margin_goal_seek(fx.hand_fact(spark), costs, fx.scenarios(spark), fx.scenario_rates(spark), DEFAULT_CONFIG, target)
        rows = {r.ctr_id: (r.multiplier, r.gm_at and round(r.gm_at, 9)) for r in got.collect()}
        want = {c: next(((k / 100, round(margin(c, k), 9)) for k in range(100, 501) if margin(c, k) >= target), (None, None)) for c in "AB"}
        assert rows == want


@pytest.mark.parametrize(
    "pack,tables_written,day",
    [(packs.day_report_pack, 3, dt.date(2025, 9, 14)), (packs.mtd_report_pack, 5, dt.date(2025, 6, 1)), (packs.day_report_pack, 3, dt.date(2030, 1, 15))],
)
def test_packs_without_facts_write_empty_tables(spark, scratch_dir, pack, tables_written, day):
    rows = pack(spark, data_dir("sf0.001"), out_dir=f"{scratch_dir}/pack", d=day).collect()
    assert [r.rows for r in rows] == [0] * tables_written


def test_refresh_takes_batches_without_visits_or_bookings(spark, scratch_dir):
    t, cfg = tables(spark), ReportConfig(fiscal_years=(2025,))
    no_visits, no_bookings = t.visits.limit(0), t.conversions.limit(0)
    job = FactRefresh(spark, t, f"{scratch_dir}/fact", cfg)
    assert active(job.run([(1, no_visits, no_bookings), (2, no_visits, t.conversions), (3, t.visits, no_bookings)])) == ACTIVE


def test_refresh_stores_few_files_per_visit_date(spark, scratch_dir):
    t = tables(spark)
    job = FactRefresh(spark, t, f"{scratch_dir}/fact", ReportConfig(fiscal_years=(2025,)))
    job.apply(1, t.visits.repartition(8), t.conversions)
    stored = spark.read.parquet(f"{scratch_dir}/fact/visits")
    dates = stored.select("visit_date").distinct().count()
    assert len(stored.inputFiles()) <= dates + 8  # a task's dates follow each other


def test_refresh_stores_visits_in_one_pass(spark, scratch_dir):
    t, reads = tables(spark), spark.sparkContext.accumulator(0)

    def counted(visit_id):
        reads.add(1)
        return visit_id

    visits = t.visits.withColumn("visit_id", F.udf(counted, "long")("visit_id"))
    job = FactRefresh(spark, t, f"{scratch_dir}/fact", ReportConfig(fiscal_years=(2025,)))
    assert active(job.run([(1, visits, t.conversions)])) == ACTIVE
    assert reads.value == len(VISIT_ROWS)


def test_refresh_keeps_odd_visits_and_changes_their_days_only(spark, scratch_dir):
    t = tables(spark)
    # Made-up late visits: a new one, a copy of it, one without a time, one without a centre.
    late = [(7, "A", DAY, LATER[2], None, None)] * 2 + [(8, "A", None, LATER[2], None, None), (9, None, DAY, LATER[2], None, None)]
    batches = [(1, t.visits, t.conversions), (2, spark.createDataFrame(late, VISITS), t.conversions.limit(0))]
    fact = FactRefresh(spark, t, f"{scratch_dir}/fact", ReportConfig(fiscal_years=(2025,))).run(batches)
    assert active(fact) == {("A", DAY.date(), 3, 1, 1, 160500), ("B", DAY.date(), 1, 0, 0, 0)}
    assert fact.count() == fact.select("date", "ctr_id").distinct().count() == 313 * t.centres.count()
    assert spark.read.parquet(f"{scratch_dir}/fact/visits").count() == len(VISIT_ROWS) + len(late)
