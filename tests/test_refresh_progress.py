"""The fact refresh resumes from its latest progress record."""

from __future__ import annotations

from pathlib import Path

from ledgerline.config import DEFAULT_CONFIG
from ledgerline.plans.refresh import FactRefresh
from ledgerline.sources.tables import Tables

from .conftest import data_dir


def test_only_the_latest_progress_record_is_read(spark, scratch_dir):
    refresh = FactRefresh(spark, Tables.from_dir(spark, data_dir("sf0.001")), f"{scratch_dir}/fact", DEFAULT_CONFIG)
    assert refresh.last_commit() == (0, None, 0)
    for batch in (1, 2, 10):
        refresh._commit(batch, batch + 1, [f"ym={batch}"])
    for old in Path(scratch_dir, "fact", "_commits").glob("batch=0000000[12]/*.parquet"):
        old.write_bytes(b"deliberately damaged for this test")
    assert refresh.last_commit() == (10, ["ym=10"], 11)
