"""Simulated revenue and margins against their exact distribution."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_CONFIG
from ledgerline.operators.risk import margin_risk_simulation
from ledgerline.plans import reports as R

from . import fixtures as fx
from .conftest import data_dir


def test_simulation_fits_the_exact_distribution(spark):
    cfg = DEFAULT_CONFIG.with_(green_gm_pct=84.2, orange_gm_pct=84.1)
    run = lambda: {r.ctr_id: r for r in margin_risk_simulation(fx.hand_fact(spark), fx.scenarios(spark), fx.scenario_rates(spark), cfg).collect()}
    rows = run()
    assert rows == run()  # the same seed gives the same rows
    # Centre A has one day in June, three in September and one in January; each month has 26 working days next year.
    chances = {26 * (666000 + 972000): 1.0}
    for _ in range(26):
        longer = Counter()
        for revenue, p in chances.items():
            for day in (859500, 774000, 486000):
                longer[revenue + day] += p / 3
        chances = longer
    chance = lambda holds: sum(p for revenue, p in chances.items() if holds(revenue))
    margin = lambda revenue: (revenue - 12 * 805000) / revenue * 100
    a = rows["A"]
    assert a.expected_rev == pytest.approx(26 * (666000 + 972000 + 706500))
    for q, value in ((0.05, a.rev_p05), (0.95, a.rev_p95)):
        assert chance(lambda r: r < value) <= q + 0.02 and chance(lambda r: r <= value) >= q - 0.02
    assert a.chance_green == pytest.approx(chance(lambda r: margin(r) >= 84.2), abs=0.02)
    assert a.chance_red == pytest.approx(chance(lambda r: margin(r) < 84.1), abs=0.02)


def test_simulation_covers_every_scenario_and_centre(spark):
    d = data_dir("odd")
    found = R.margin_risk_simulation(spark, d)
    pnl = R.scenario_pnl(spark, d).where("fiscal_year = 2025")
    both = pnl.join(found, ["scenario_id", "ctr_id"], "full").collect()
    assert len(both) == pnl.count()
    for r in both:
        assert 0 <= r.chance_green <= 1 and 0 <= r.chance_red <= 1 and r.rev_p05 <= r.rev_p95
        assert r.annual_cost is not None or r.chance_red == 1
        assert r.expected_rev == pytest.approx(float(r.revenue), rel=0.05)  # next year has about as many days


def test_centres_with_the_same_days_have_the_same_range(spark):
    fact = fx.hand_fact(spark).where("ctr_id = 'A'")
    twin = fact.withColumn("ctr_id", F.lit("A2"))  # made up for the test
    found = margin_risk_simulation(fact.union(twin), fx.scenarios(spark), fx.scenario_rates(spark), DEFAULT_CONFIG)
    a, b = found.orderBy("ctr_id").drop("ctr_id").collect()
    assert a == b and a.rev_p05 < a.rev_p95
