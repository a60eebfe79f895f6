"""Every report with reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import reports as R
from ledgerline.plans.sql import available, reference_sql

from .compare import assert_same
from .conftest import data_dir

REPORTS = [n for n in available() if hasattr(R, n)]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    assert_same(getattr(R, name)(spark, d), d, reference_sql(name))


@pytest.mark.parametrize("name", ["daily_fact", "centre_pnl", "scenario_pnl", "rejected_rows_summary"])
def test_matches_reference_sql_larger(spark, name):
    d = data_dir("sf0.01")
    assert_same(getattr(R, name)(spark, d), d, reference_sql(name))
