"""A fact built for a date range equals the full fact's rows in that range."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.operators.fact import daily_fact
from ledgerline.sources.tables import Tables

from .conftest import data_dir

RANGES = [
    (dt.date(2024, 4, 1), dt.date(2024, 4, 1)),
    (dt.date(2025, 9, 1), dt.date(2025, 9, 15)),
    (dt.date(2025, 9, 14), dt.date(2025, 9, 14)),
    (dt.date(2026, 3, 1), dt.date(2026, 3, 31)),
    (dt.date(2024, 12, 20), dt.date(2025, 1, 10)),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_range_build_matches_full_fact(spark, folder):
    t = Tables.from_dir(spark, data_dir(folder))
    cfg = ReportConfig()
    full = daily_fact(t, cfg)
    for lo, hi in RANGES:
        part = daily_fact(t, cfg, (lo, hi))
        want = full.where(F.col("date").between(lo, hi))
        assert part.exceptAll(want).count() == 0 and want.exceptAll(part).count() == 0, (lo, hi)
