"""Reports over a sparse hand-built fact with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.operators import daily, profitability, revenue, scenarios, services
from ledgerline.operators.fact import centre_costs, unit_prices

from . import fixtures as fx

CFG = ReportConfig(fiscal_years=(2025,))
D = dt.date(2025, 9, 15)


@pytest.fixture(scope="module")
def hand(spark):
    fact = fx.hand_fact(spark)
    costs = centre_costs(fx.centres(spark), fx.scenarios(spark), CFG)
    prices = unit_prices(fx.scenarios(spark), fx.scenario_rates(spark))
    return fact, costs, prices, fx.services(spark)


def test_fixture_revenue_per_row(hand):
    fact = hand[0]
    got = {(r.date, r.ctr_id): int(r.total_rev) for r in fact.collect()}
    assert got == {(d, c): rev for d, c, *_, rev in fx.HAND_ROWS}


def test_executive_kpis(hand):
    fact, costs, _, _ = hand
    r = profitability.executive_kpis(fact, costs, CFG).collect()[0]
    assert int(r.revenue) == 5_743_500
    assert int(r.cost) == 19_044_000
    assert r.gm == pytest.approx(-231.5748, abs=1e-4)
    assert (r.walk_ins, r.conversions) == (98, 127)
    assert r.avg_ticket == pytest.approx(45_224.4094, abs=1e-4)
    assert r.daily_rev == pytest.approx(820_500)
    assert r.profitable is False and r.on_target is False


def test_centre_pnl_drops_centre_without_facts(hand):
    fact, costs, _, _ = hand
    rows = profitability.centre_pnl(fact, costs).collect()
    assert [r.ctr_id for r in rows] == ["A", "B"]
    a, b = rows
    assert (int(a.annual_rev), int(a.gp)) == (3_757_500, -5_902_500)
    assert a.gm == pytest.approx(-157.0858, abs=1e-4)
    assert (int(b.annual_rev), int(b.gp)) == (1_986_000, -2_634_000)
    assert b.gm == pytest.approx(-132.6284, abs=1e-4)


def test_key_insights_names_the_true_lowest_margin(hand):
    fact, costs, _, svc = hand
    pnl = profitability.centre_pnl(fact, costs)
    mix = services.service_mix(fact, svc, CFG)
    r = profitability.key_insights(pnl, mix, CFG).collect()[0]
    assert (r.top_rev_ctr, r.low_rev_ctr, r.top_gm_ctr, r.low_gm_ctr) == ("A", "B", "B", "A")
    assert r.sa_share == pytest.approx(0.6790, abs=1e-4)


def test_centre_totals_count_own_days(hand):
    rows = {r.ctr_id: r for r in profitability.centre_totals(hand[0]).collect()}
    assert (rows["A"].walk_ins, rows["A"].days) == (55, 5)
    assert (rows["B"].walk_ins, rows["B"].days) == (43, 4)


def test_service_mix(hand):
    fact, _, _, svc = hand
    rows = services.service_mix(fact, svc, CFG).collect()
    assert [r.service for r in rows] == ["sa", "fl", "ff", "fh", "l1"]
    assert [r.conversions for r in rows] == [26, 33, 25, 34, 9]
    assert [int(r.revenue) for r in rows] == [3_900_000, 346_500, 75_000, 612_000, 810_000]
    assert sum(r.rev_share for r in rows) == pytest.approx(1.0)


def test_conversion_vs_target(hand):
    fact, _, prices, svc = hand
    rows = services.conversion_vs_target(fact, svc, prices, CFG).collect()
    assert [round(r.actual * 100, 4) for r in rows] == [26.5306, 33.6735, 25.5102, 34.6939, 9.1837]


def test_quarter_matrix_fills_missing_quarters(hand):
    rows = {r.ctr_id: r for r in revenue.quarter_matrix(revenue.quarterly_by_centre(hand[0])).collect()}
    assert [int(x) for x in (rows["A"].q1, rows["A"].q2, rows["A"].q3, rows["A"].q4)] == [666_000, 2_119_500, 0, 972_000]
    assert [int(x) for x in (rows["B"].q1, rows["B"].q2, rows["B"].q3, rows["B"].q4)] == [0, 1_986_000, 0, 0]


def test_quarterly_pnl_has_four_quarters(spark, hand):
    fact, costs, _, _ = hand
    # A quarter with no rows at all still appears when the fact is zero-filled;
    # the hand fact is sparse, so give Q3 one idle row.
    from pyspark.sql import functions as F

    idle = fact.where(F.col("date") == dt.date(2025, 9, 2)).withColumns(
        {"date": F.lit(dt.date(2025, 10, 1)), "quarter": F.lit("Q3"), "month_num": F.lit(10), "month_lbl": F.lit("Oct-25")}
    )
    rows = {r.period: r for r in profitability.quarterly_pnl(fact.unionByName(idle), costs).collect()}
    assert [int(rows[q].revenue) for q in ("Q1", "Q2", "Q3", "Q4")] == [666_000, 4_105_500, 0, 972_000]
    assert all(int(rows[q].cost) == 4_761_000 for q in ("Q1", "Q2", "Q3", "Q4"))
    assert rows["Q3"].gm == 0.0
    assert int(rows["FY Total"].cost) == 19_044_000


def test_service_share_by_centre(hand):
    fact, _, _, svc = hand
    rows = services.service_share_by_centre(fact, svc, CFG).collect()
    got = {(r.ctr_id, r.service): r.share_pct for r in rows}
    assert [got[("A", s)] for s in ("sa", "fl", "ff", "fh", "l1")] == [67.9, 5.9, 1.4, 10.5, 14.4]
    assert [got[("B", s)] for s in ("sa", "fl", "ff", "fh", "l1")] == [68.0, 6.3, 1.2, 10.9, 13.6]


def test_day_reports(hand):
    fact, _, _, svc = hand
    k = daily.day_kpis(fact, D, CFG).collect()[0]
    assert (int(k.revenue), k.walk_ins, k.conversions) == (1_329_000, 22, 26)
    assert k.avg_ticket == pytest.approx(51_115.3846, abs=1e-4)
    by_s = {r.service: r for r in daily.day_by_service(fact, D, svc, CFG).collect()}
    assert by_s["ff"].avg_ticket == 0.0
    assert [r.ctr_id for r in daily.day_by_centre(fact, D, CFG).collect()] == ["B", "A"]


def test_mtd_reports_use_the_right_day_counts(hand):
    fact = hand[0]
    k = daily.mtd_kpis(fact, D).collect()[0]
    assert (int(k.revenue), k.days, k.caption) == (3_471_000, 4, "September 2025")
    by_c = {r.ctr_id: r.daily_avg for r in daily.mtd_by_centre(fact, D, CFG).collect()}
    assert by_c == {"A": 529_875.0, "B": 337_875.0}
    assert [int(r.revenue) for r in daily.mtd_daily_revenue(fact, D).collect()] == [1_368_000, 0, 774_000, 1_329_000]


def test_running_totals(hand):
    fact = hand[0]
    from pyspark.sql import functions as F

    sept = F.col("date").between(dt.date(2025, 9, 1), D)
    cum = [int(r.mtd_revenue) for r in daily.mtd_cumulative(fact).where(sept).collect()]
    assert cum == [1_368_000, 1_368_000, 2_142_000, 3_471_000]
    avg = [r.avg3 for r in daily.mtd_moving_average(fact).where(sept).collect()]
    assert avg == pytest.approx([1_368_000, 684_000, 714_000, 701_000])


def test_slices_on_a_sunday(hand):
    fact = hand[0]
    sunday = dt.date(2025, 9, 14)
    assert daily.day_slice(fact, sunday).count() == 0
    assert daily.mtd_slice(fact, sunday).count() == 4
    assert daily.day_kpis(fact, sunday, CFG).count() == 0
    assert daily.mtd_kpis(fact, dt.date(2025, 8, 31)).count() == 0


def test_monthly_revenue(hand):
    months = revenue.monthly_by_centre(hand[0])
    rows = [(r.year, r.month_num, r.ctr_id, int(r.total_rev)) for r in months.collect()]
    assert rows == [(2025, 6, "A", 666_000), (2025, 9, "A", 2_119_500), (2025, 9, "B", 1_986_000), (2026, 1, "A", 972_000)]
    assert [(r.month_lbl, int(r.total_rev)) for r in revenue.monthly_totals(hand[0]).collect()] == [("Jun-25", 666_000), ("Sep-25", 4_105_500), ("Jan-26", 972_000)]
    assert [int(r.total_rev) for r in revenue.centre_monthly_series(months, "A").collect()] == [666_000, 2_119_500, 972_000]


def test_date_coverage(hand):
    idle = hand[0].where("date = '2025-09-02'").withColumn("date", F.lit(dt.date(2026, 3, 31))).withColumn("walk_ins", F.lit(0).cast("bigint"))
    (r,) = daily.date_coverage(hand[0].union(idle), CFG).collect()
    assert (r.first_date, r.last_date, r.days) == (dt.date(2025, 6, 30), dt.date(2026, 3, 31), 8)
    assert (r.active_first, r.active_last) == (dt.date(2025, 6, 30), dt.date(2026, 1, 2))


def test_efficiency_and_bands(hand):
    fact, costs, _, _ = hand
    eff = profitability.centre_efficiency(profitability.centre_totals(fact), costs)
    a, b = sorted(eff.collect(), key=lambda r: r.ctr_id)
    assert (a.cost_sq, a.rev_sq, a.rev_mbr, a.rev_day) == (2415.0, 939.375, 626_250.0, 751_500.0)
    assert (b.cost_sq, b.rev_sq, b.rev_mbr, b.rev_day) == (9240.0, 3972.0, 331_000.0, 496_500.0)
    assert (a.cost_pct, a.rev_wi, b.rev_wi) == pytest.approx((257.0858, 68_318.1818, 46_186.0465), abs=1e-4)
    bands = lambda green, orange: {r.ctr_id: r.band for r in profitability.margin_bands(eff, CFG, green, orange).collect()}
    assert bands(-140, -160) == {"A": "orange", "B": "green"}  # margins of -157.1 and -132.6
    assert bands(-100, -140) == {"A": "red", "B": "orange"}


def test_service_pnl(hand):
    fact, costs, _, svc = hand
    idle = fact.where("ctr_id = 'B' and total_rev = 0").withColumn("ctr_id", F.lit("C"))
    rows = {(r.ctr_id, r.service): r for r in profitability.service_pnl(fact.union(idle), costs, svc, CFG).collect()}
    assert len(rows) == 15
    a = rows["A", "sa"]  # 17 of 83 bookings bear 9,660,000
    assert (a.bookings, int(a.revenue)) == (17, 2_550_000)
    assert (a.cost, a.gp, a.gm) == pytest.approx((1_978_554.2169, 571_445.7831, 22.4096), abs=1e-4)
    c = rows["C", "l1"]
    assert (c.bookings, c.revenue, c.cost, c.gm) == (0, 0, pytest.approx(4_764_000 / 5), None)


@pytest.fixture(scope="module")
def plans(spark):
    """The base scenario, and one with a lower ticket that sells the core service twice as well."""
    base, rates = fx.scenarios(spark), fx.scenario_rates(spark)
    bold = base.withColumn("scenario_id", F.lit("bold")).withColumn("ticket_size", F.lit(100_000).cast(base.schema["ticket_size"].dataType))
    doubled = F.when(F.col("service") == "sa", F.col("conversion_rate") * 2).otherwise(F.col("conversion_rate"))
    bold_rates = rates.withColumn("scenario_id", F.lit("bold")).withColumn("conversion_rate", doubled.cast(rates.schema["conversion_rate"].dataType))
    return base.union(bold), rates.union(bold_rates)


def test_scenario_pnl(hand, plans):
    got = {(r.scenario_id, r.ctr_id): (int(r.revenue), int(r.gp)) for r in scenarios.scenario_pnl(hand[0], *plans, CFG).collect()}
    assert got == {
        ("base", "A"): (3_757_500, -5_902_500), ("base", "B"): (1_986_000, -2_634_000),
        ("bold", "A"): (4_205_000, -5_455_000), ("bold", "B"): (2_224_000, -2_396_000),
    }


def test_price_services(hand, plans):
    rows = {(r.scenario_id, r.date, r.ctr_id): r for r in scenarios.price_services(hand[0], *plans, CFG).collect()}
    assert len(rows) == 16  # B sold nothing on 2 September
    r = rows["bold", D, "A"]
    assert [int(x) for x in (r.sa_rev, r.fl_rev, r.ff_rev, r.fh_rev, r.l1_rev, r.total_rev)] == [200_000, 28_000, 0, 36_000, 60_000, 324_000]
    assert int(rows["base", D, "A"].total_rev) == 486_000


def test_expected_conversions(hand, plans):
    def rows(factor):
        found = scenarios.expected_conversions(hand[0], hand[3], plans[1], CFG, factor).collect()
        return {(r.scenario_id, r.ctr_id, r.month_num, r.service): (r.walk_ins, r.expected, r.actual) for r in found}

    whole, half = rows(1.0), rows(0.5)
    assert whole["base", "B", 9, "sa"] == (43, 13, 9) and whole["bold", "B", 9, "sa"] == (43, 26, 9)
    assert half["base", "A", 6, "sa"] == (10, 2, 3) and half["base", "A", 6, "l1"] == (10, 0, 1)  # 1.5 and 0.5 go to even numbers
