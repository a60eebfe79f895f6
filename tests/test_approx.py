"""Approximate aggregates stay within their stated error of exact results."""

from __future__ import annotations

from ledgerline.plans import reports as R

from .conftest import data_dir


def test_distinct_visitors_within_five_percent(spark):
    d = data_dir("sf0.01")
    est = {(r.fiscal_year, r.ctr_id): r.visitors_est for r in R.approx_distinct_visitors(spark, d).collect()}
    exact = {(r.fiscal_year, r.ctr_id): r.visitors for r in R.repeat_visitor_rate(spark, d).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_daily_revenue_quantiles_within_rank_tolerance(spark):
    d = data_dir("sf0.01")
    q = {(r.fiscal_year, r.ctr_id): r for r in R.approx_daily_revenue_quantiles(spark, d).collect()}
    values = {}
    for r in R.daily_fact(spark, d).select("fiscal_year", "ctr_id", "total_rev").collect():
        values.setdefault((r.fiscal_year, r.ctr_id), []).append(float(r.total_rev))
    assert q.keys() == values.keys()
    for k, xs in values.items():
        xs.sort()
        n = len(xs)
        assert q[k].days == n
        for p, got in ((0.5, q[k].p50), (0.9, q[k].p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n, (k, p, got)
