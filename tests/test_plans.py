"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import reports as R

from .conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["daily_fact", "centre_pnl", "scenario_pnl", "visit_conversion_funnel", "margin_goal_seek"])
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(R, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_visit_date_bounds_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(R.daily_fact(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(visited_at,2024-04-01T00:00)" in text
    assert "LessThan(visited_at,2026-04-01T00:00)" in text


def test_unused_columns_are_not_read(spark):
    text = plan_text(R.daily_fact(spark, data_dir("sf0.001")))
    # Free-text columns never reach a scan of the fact build.
    assert "remarks" not in text and "note" not in text


def test_day_slice_prunes_the_grid(spark):
    df = R.day_slice(spark, data_dir("sf0.001"), d=dt.date(2025, 9, 15))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "2025-09-15" in text


def test_windows_are_partitioned(spark):
    for name in ("mtd_cumulative", "centre_mtd_cumulative", "top_days_by_centre", "revenue_anomaly_days", "idle_centre_days"):
        text = plan_text(getattr(R, name)(spark, data_dir("sf0.001")))
        assert "SinglePartition" not in text, name


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("sf0.001")
    names = ["centre_pnl", "quarter_matrix", "state_centre_ranking", "visitor_cohorts", "margin_goal_seek"]
    before = {n: sorted(map(tuple, getattr(R, n)(spark, d).collect()), key=repr) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        after = {n: sorted(map(tuple, getattr(R, n)(spark, d).collect()), key=repr) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert before == after
