"""Validated ingest: quarantine reasons, idempotent re-runs, schema checks."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.sources.ingest import ingest_conversions, ingest_visits
from ledgerline.sources.tables import SchemaMismatch, Tables

from . import fixtures as fx
from .conftest import data_dir


def _snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_visits_ingest_is_idempotent(spark, scratch_dir):
    d = data_dir("odd")
    t = Tables.from_dir(spark, d)
    clean, quar = f"{scratch_dir}/clean", f"{scratch_dir}/quarantine"
    r1 = ingest_visits(spark, t.path("visits"), t.centres, clean, quar)
    first = (_snapshot(r1.clean), _snapshot(r1.quarantine))
    r2 = ingest_visits(spark, t.path("visits"), t.centres, clean, quar)
    assert (_snapshot(r2.clean), _snapshot(r2.quarantine)) == first
    raw = t.visits
    assert r1.clean.count() == r1.clean.select("visit_id").distinct().count()
    assert r1.clean.count() + r1.quarantine.select("visit_id").distinct().count() == raw.select("visit_id").distinct().count()
    reasons = {r.reason for r in r1.quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_time", "unknown_centre"}


def test_conversions_ingest_keeps_versions_once(spark, scratch_dir):
    d = data_dir("odd")
    t = Tables.from_dir(spark, d)
    clean, quar = f"{scratch_dir}/clean", f"{scratch_dir}/quarantine"
    r = ingest_conversions(spark, t.path("conversions"), t.centres, t.services, clean, quar)
    keys = r.clean.select("conv_id", "updated_at")
    assert keys.count() == keys.distinct().count()
    again = ingest_conversions(spark, t.path("conversions"), t.centres, t.services, clean, quar)
    assert again.clean.count() == r.clean.count() and again.quarantine.count() == r.quarantine.count()


def test_schema_mismatch_fails(spark, scratch_dir):
    path = f"{scratch_dir}/bad_visits"
    # Made-up rows for the test: visit_id stored as a string.
    spark.createDataFrame([("1", "C1", dt.datetime(2025, 1, 1))], "visit_id string, ctr_id string, visited_at timestamp_ntz").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        ingest_visits(spark, path, fx.centres(spark), f"{scratch_dir}/c", f"{scratch_dir}/q")
