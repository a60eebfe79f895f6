"""Past states, repairs, cancellations and changing plans, over made-up records with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_CONFIG
from ledgerline.operators import history, outlook, timeline
from ledgerline.operators.fact import base_prices, centre_costs, daily_fact
from ledgerline.operators.profiles import visitor_profiles
from ledgerline.plans import pipelines
from ledgerline.plans import reports as R
from ledgerline.plans.sql import reference_sql
from ledgerline.schemas import CONVERSIONS, VISITS
from ledgerline.sources.tables import Tables

from . import fixtures as fx
from .compare import assert_same
from .conftest import data_dir
from .test_planning import DAY, tables

WRITTEN = {
    "fact_history": pipelines.fact_history_table,
    "visitor_profiles": pipelines.visitor_profiles_table,
    "unknown_centre_recovery": pipelines.unknown_centre_recovery,
}


@pytest.mark.parametrize("name", WRITTEN)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_written_table_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    assert_same(WRITTEN[name](spark, d), d, reference_sql(name))


def test_history_has_a_row_for_every_change(spark):
    states = history.fact_history(tables(spark), DEFAULT_CONFIG).collect()
    got = {(r.ctr_id, r.date, r.known_on.day): (r.walk_ins, r.sa, r.fl, int(r.total_rev)) for r in states}
    assert len(states) == len(got)
    assert got == {
        ("A", DAY.date(), 15): (2, 1, 2, 171000),
        ("A", DAY.date(), 16): (2, 1, 0, 150000),
        ("A", DAY.date(), 17): (2, 1, 1, 160500),
        ("B", DAY.date(), 15): (1, 0, 0, 0),
    }


@pytest.mark.parametrize("day", [dt.date(2024, 12, 31), dt.date(2025, 9, 15), dt.date(2027, 1, 1)])
def test_history_rebuilds_the_fact_of_a_date(spark, day):
    t = Tables.from_dir(spark, data_dir("sf0.001"))
    states = pipelines.fact_history_table(spark, data_dir("sf0.001"))
    got = history.fact_as_of(states, t.centres, base_prices(t, DEFAULT_CONFIG), DEFAULT_CONFIG, day)
    known = t.replace(visits=outlook.known_by(t.visits, "recorded_at", day), conversions=outlook.known_by(t.conversions, "updated_at", day))
    want = daily_fact(known, DEFAULT_CONFIG)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_provision_for_cancellations(spark):
    old, young = dt.datetime(2025, 5, 5, 10), dt.datetime(2025, 9, 5, 10)
    version = lambda i, status, booked, days: (i, None, "A", "sa", status, booked, booked + dt.timedelta(days=days), None)
    # Of four old bookings one was cancelled after 5 days and one after 30; two of the three still booked after 10 days stood.
    rows = [version(i, "booked", old, 0) for i in range(4)] + [version(2, "cancelled", old, 5), version(3, "cancelled", old, 30)]
    rows += [version(4, "booked", young, 0), version(5, "booked", young, 0), version(5, "cancelled", young, 1), version(4, "cancelled", young, 20)]
    t = tables(spark)
    found = outlook.cancellation_provision(
        spark.createDataFrame(rows, CONVERSIONS), t.centres, t.services, base_prices(t, DEFAULT_CONFIG), DEFAULT_CONFIG
    ).collect()
    assert len(found) == 3 * 6  # three centres, April to September
    got = {(r.ctr_id, r.month_num): (int(r.booked_rev), r.expected_rev, r.provision) for r in found if r.booked_rev}
    assert got == {("A", 5): (300000, 300000.0, 0.0), ("A", 9): (150000, 100000.0, 50000.0)}


def test_each_day_is_priced_by_its_plan(spark):
    base, rates = fx.scenarios(spark), fx.scenario_rates(spark)
    changes = {"scenario_id": F.lit("dear"), "ticket_size": F.lit(200000).cast("decimal(18,2)"), "rent_per_sqft": F.lit(100).cast("decimal(18,2)")}
    plans = (("dear", dt.date(2025, 9, 14)), ("base", dt.date(2024, 4, 1)))
    rows = timeline.dated_plan_pnl(
        fx.hand_fact(spark), base.unionByName(base.withColumns(changes)), rates.unionByName(rates.withColumn("scenario_id", F.lit("dear"))), DEFAULT_CONFIG, plans
    ).collect()
    got = {(r.ctr_id, r.month_num): (int(r.revenue), int(r.cost), int(r.gp)) for r in rows}
    # September: two days at 150,000 a ticket and one at 200,000; the month is charged the plan of its first day.
    assert got[("A", 9)] == (859500 + 774000 + 648000, 805000, 1476500)
    assert got[("A", 1)] == (1296000, 725000, 571000)


def test_repaired_centre_ids(spark, scratch_dir):
    t = tables(spark)
    booking = lambda i, visit, centre, service: (i, visit, centre, service, "booked", DAY, DAY, None)
    # 20 takes the centre of visit 5, 21 that of visit 4, whose own id "A " is repaired; 22 stays unknown.
    more = [booking(20, 5, None, "sa"), booking(21, 4, "?", "fl"), booking(22, None, "?", "fl"), booking(23, 5, "\ta", "ff")]
    t = t.replace(conversions=t.conversions.unionByName(spark.createDataFrame(more, CONVERSIONS)))
    for name in ("visits", "conversions", "centres", "services", "scenarios", "scenario_rates"):
        t.get(name).write.parquet(f"{scratch_dir}/data/{name}.parquet")
    gains = pipelines.unknown_centre_recovery(spark, f"{scratch_dir}/data", out_dir=f"{scratch_dir}/out").collect()
    assert len(gains) == 6  # three centres, two years
    got = {(r.fiscal_year, r.ctr_id): (r.walk_ins_added, r.bookings_added, int(r.revenue_added)) for r in gains if r.walk_ins_added or r.bookings_added}
    assert got == {(2025, "A"): (1, 2, 13500), (2025, "B"): (0, 1, 150000)}
    repaired = spark.read.parquet(f"{scratch_dir}/out/conversions_repaired").select("conv_id", "old_ctr_id", "new_ctr_id").collect()
    assert {tuple(r) for r in repaired} == {(20, None, "B"), (21, "?", "A"), (23, "\ta", "A")}
    assert [r.conv_id for r in spark.read.parquet(f"{scratch_dir}/out/conversions_unknown").collect()] == [22]


def test_profile_of_a_visitor(spark):
    t = tables(spark)
    # Visitor 7 came to A twice and to B once; visit 1 led to bookings 10 and 12; booking 11 of visit 2 was cancelled.
    visits = [(1, "A", DAY, DAY, 7, None), (2, "A", DAY, DAY, 7, None), (5, "B", DAY + dt.timedelta(days=1), DAY, 7, None), (6, "B", DAY, DAY, 8, None)]
    rows = visitor_profiles(
        spark.createDataFrame(visits + visits[:1], VISITS), t.conversions, t.centres, t.services, base_prices(t, DEFAULT_CONFIG), DEFAULT_CONFIG
    ).collect()
    day = DAY.date()
    assert {tuple(r[:7]) + (tuple(r.services), int(r.revenue), r.revenue_rank) for r in rows} == {
        (7, 3, day, day + dt.timedelta(days=1), 2, "A", 2, ("fl", "sa"), 160500, 1),
        (8, 1, day, day, 1, "B", 0, (), 0, 2),
    }


def test_outlook_beats_the_straight_line(spark):
    d, day = data_dir("sf0.01"), DEFAULT_CONFIG.report_date
    outlook_rows = {r.ctr_id: r for r in R.fiscal_year_outlook(spark, d).collect()}
    final = {r.ctr_id: float(r.total) for r in R.daily_fact(spark, d).where("fiscal_year = 2025").groupBy("ctr_id").agg(F.sum("total_rev").alias("total")).collect()}
    assert outlook_rows.keys() == final.keys()
    days = [dt.date(2025, 4, 1) + dt.timedelta(days=i) for i in range(365)]
    work = [x for x in days if x.weekday() < 6]
    straight = {c: float(r.revenue_to_date) / sum(x <= day for x in work) * len(work) for c, r in outlook_rows.items()}
    distance = lambda guess: sum(abs(guess[c] - final[c]) for c in final)
    assert distance({c: r.projected_rev for c, r in outlook_rows.items()}) < 0.5 * distance(straight)


def test_outlook_by_hand(spark):
    t = tables(spark)
    costs = centre_costs(t.centres, t.scenarios, DEFAULT_CONFIG)
    booking = lambda i, day, centre, written=None: (i, None, centre, "sa", "booked", day, written or day, None)
    # Last year two of three sales fell before 15 September, so revenue to date grows by half; sale 5 was written too late to be known.
    sales = [
        booking(1, dt.datetime(2024, 5, 6), "A"), booking(2, dt.datetime(2024, 9, 13), "B"), booking(3, dt.datetime(2025, 2, 3), "A"),
        booking(4, dt.datetime(2025, 6, 2), "A"), booking(5, dt.datetime(2025, 6, 2), "A", dt.datetime(2025, 9, 16)),
    ]
    found = outlook.fiscal_year_outlook(t.replace(conversions=spark.createDataFrame(sales, CONVERSIONS)), costs, DEFAULT_CONFIG)
    rows = {r.ctr_id: r for r in found.collect()}
    a = rows["A"]
    assert (a.fiscal_year, int(a.revenue_to_date), a.projected_rev, a.projected_gp) == (2025, 150000, 225000.0, 225000.0 - 12 * 805000)
    assert (rows["C"].projected_rev, rows["C"].projected_gm) == (0.0, None)
    # With no sales last year: 144 of the year's 313 working days are over.
    alone = outlook.fiscal_year_outlook(t.replace(conversions=spark.createDataFrame(sales[3:], CONVERSIONS)), costs, DEFAULT_CONFIG)
    assert alone.where("ctr_id = 'A'").first().projected_rev == pytest.approx(150000 * 313 / 144)
