"""Reports over a stored fact, and the refresh of all pages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_CONFIG
from ledgerline.plans import packs, pipelines
from ledgerline.plans import reports as R

from .conftest import data_dir
from .test_plans import plan_text

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    out = f"{tmp_path_factory.mktemp('refresh')}/out"
    return out, {r.report: r for r in packs.dashboard_refresh(spark, data_dir(FOLDER), out_dir=out).collect()}


@pytest.mark.parametrize("name", ["centre_pnl", "executive_kpis", "day_by_centre", "mtd_kpis", "quarter_matrix", "scenario_pnl"])
def test_same_report_without_raw_records(spark, refreshed, name):
    report, cfg = getattr(R, name), DEFAULT_CONFIG.with_(stored_fact=f"{refreshed[0]}/_fact")
    stored = report(spark, data_dir(FOLDER), cfg)
    assert sorted(map(str, stored.collect())) == sorted(map(str, report(spark, data_dir(FOLDER)).collect()))
    assert "visited_at" not in plan_text(stored) and "booked_at" not in plan_text(stored)


def test_day_reports_read_one_fiscal_year(spark, refreshed):
    cfg = DEFAULT_CONFIG.with_(stored_fact=f"{refreshed[0]}/_fact")
    assert "PartitionFilters: [isnotnull(fiscal_year" in R.day_slice(spark, data_dir(FOLDER), cfg)._jdf.queryExecution().toString()


def test_control_totals(spark, refreshed):
    fact = R.daily_fact(spark, data_dir(FOLDER))
    total = lambda where: fact.where(where).agg(F.coalesce(F.sum("total_rev"), F.lit(0))).first()[0]
    want = {"day": total("date = '2025-09-15'"), "mtd": total("date between '2025-09-01' and '2025-09-15'")}
    everything, rows = total("true"), refreshed[1]
    assert len(rows) == 21
    for name, r in rows.items():
        none = name in ("key_insights", "margin_bands", "conversion_vs_target")
        assert r.revenue == (None if none else want.get(r.page, everything)), name
        assert r.rows == spark.read.parquet(f"{refreshed[0]}/{name}").count()


def test_another_date_reuses_the_stored_tables(spark, refreshed, scratch_dir):
    sunday = packs.dashboard_refresh(spark, data_dir(FOLDER), out_dir=f"{scratch_dir}/out", d=dt.date(2025, 9, 14), stored=refreshed[0])
    rows = {r.report: r for r in sunday.collect()}
    assert (rows["day_kpis"].rows, rows["day_kpis"].revenue) == (0, 0)
    assert rows["mtd_kpis"].rows == 1 and rows["centre_pnl"] == refreshed[1]["centre_pnl"]
