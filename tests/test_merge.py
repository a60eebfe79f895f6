"""The current-bookings table is the same for any batch split and order."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from ledgerline.plans.merge import CommitLog, CurrentBookings, merge_versions
from ledgerline.schemas import CONVERSIONS
from ledgerline.sources.tables import Tables

from .conftest import data_dir


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def test_any_split_and_order_gives_the_same_table(spark, scratch_dir):
    conv = Tables.from_dir(spark, data_dir("sf0.001")).conversions
    cut = F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")
    early, late = conv.where(F.col("updated_at") < cut), conv.where(F.col("updated_at") >= cut)

    forward = CurrentBookings(spark, f"{scratch_dir}/forward", span=500)
    forward.merge(early)
    forward.merge(late)

    backward = CurrentBookings(spark, f"{scratch_dir}/backward")
    backward.merge(late)
    backward.merge(early)
    backward.merge(late)  # a repeated batch changes nothing

    whole = CurrentBookings(spark, f"{scratch_dir}/whole")
    whole.merge(conv)

    assert _table(forward.table()) == _table(backward.table()) == _table(whole.table())
    t = whole.table()
    assert t.count() == conv.select("conv_id").distinct().count()
    versions = conv.groupBy("conv_id").agg(F.count_distinct("updated_at").alias("v"))
    assert t.join(versions, "conv_id").where(F.col("versions") != F.col("v")).count() == 0


def test_a_recent_batch_rewrites_recent_buckets_only(spark, scratch_dir):
    conv = Tables.from_dir(spark, data_dir("sf0.001")).conversions
    last = conv.agg(F.max("conv_id")).first()[0]
    store = CurrentBookings(spark, f"{scratch_dir}/store", span=500)
    store.merge(conv)
    before = store.log.latest()[1]
    store.merge(conv.where(F.col("conv_id") == last))
    after = store.log.latest()[1]
    assert len(before) == len(after) > 3
    assert before[:-1] == after[:-1] and before[-1] != after[-1]


def test_a_merge_tells_old_and_new_states_and_deals_rows_once(spark, scratch_dir):
    # Made-up booking versions for the test: 1 is cancelled, 2 is sent again, 3 is new.
    d = dt.datetime(2025, 9, 15, 12)
    at = lambda day: d + dt.timedelta(days=day)
    first = spark.createDataFrame([(1, 1, "A", "sa", "booked", d, at(1), None), (2, 2, "A", "fl", "booked", d, at(1), None)], CONVERSIONS)
    second = spark.createDataFrame(
        [(1, 1, "A", "sa", "cancelled", d, at(2), None), (2, 2, "A", "fl", "booked", d, at(1), None), (3, 3, "B", "sa", "booked", d, at(2), None)], CONVERSIONS
    )
    store = CurrentBookings(spark, f"{scratch_dir}/store")
    changes = lambda seq: {(r.ctr_id, r.service, r.status, r.n) for r in store.changes(seq).collect()}
    assert changes(store.merge(first)) == {("A", "sa", "booked", 1), ("A", "fl", "booked", 1)}
    assert changes(store.merge(second)) == {("A", "sa", "booked", -1), ("A", "sa", "cancelled", 1), ("B", "sa", "booked", 1)}
    plan = merge_versions(store.stored(), second, 100)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_a_batch_leaves_distant_bookings_unwritten(spark, scratch_dir):
    # Made-up bookings for the test, 300,000 ids apart.
    d = dt.datetime(2025, 9, 15, 12)
    booking = lambda i, status, day: (i, i, "A", "sa", status, d, d + dt.timedelta(days=day), None)
    store = CurrentBookings(spark, f"{scratch_dir}/store")
    store.merge(spark.createDataFrame([booking(1, "booked", 1), booking(300_001, "booked", 1)], CONVERSIONS))
    old = store.log.latest()[1]
    store.merge(spark.createDataFrame([booking(300_001, "cancelled", 2)], CONVERSIONS))
    new = store.log.latest()[1]
    assert old[0] == new[0] and old[1] != new[1]
    assert {(r.conv_id, r.status, r.versions) for r in store.table().collect()} == {(1, "booked", 1), (300_001, "cancelled", 2)}


def test_a_table_keeps_its_span(spark, scratch_dir):
    conv = Tables.from_dir(spark, data_dir("sf0.001")).conversions
    last = conv.agg(F.max("conv_id")).first()[0]
    CurrentBookings(spark, f"{scratch_dir}/store", span=500).merge(conv)
    reopened = CurrentBookings(spark, f"{scratch_dir}/store")
    before = _table(reopened.table())
    reopened.merge(conv.where(F.col("conv_id").isin(1, last)))
    assert _table(reopened.table()) == before


def test_tables_without_a_recorded_span_stay_whole(spark, scratch_dir):
    conv = Tables.from_dir(spark, data_dir("sf0.001")).conversions
    store = CurrentBookings(spark, f"{scratch_dir}/store", span=1_000_000)
    store.merge(conv)
    seq, folders, _ = store.log.latest()
    store.log.commit(seq + 1, folders, None)
    before = _table(store.table())
    far = conv.limit(1).withColumn("conv_id", F.lit(130_000).cast("long"))
    reopened = CurrentBookings(spark, f"{scratch_dir}/store")
    reopened.merge(far)
    assert len(reopened.log.latest()[1]) == 1
    assert len(_table(reopened.table())) == len(before) + 1


def test_only_the_latest_commit_record_is_read(spark, scratch_dir):
    log = CommitLog(spark, f"{scratch_dir}/store")
    assert log.latest() == (0, None, None)
    for seq in (1, 2, 10):
        log.commit(seq, [f"folder-{seq}"], 500)
    for old in Path(scratch_dir, "store", "_commits").glob("seq=0000000[12]/*.parquet"):
        old.write_bytes(b"deliberately damaged for this test")
    assert log.latest() == (10, ["folder-10"], 500)


def test_a_merge_can_start_from_an_earlier_commit(spark, scratch_dir):
    conv = Tables.from_dir(spark, data_dir("sf0.001")).conversions
    cut = F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")
    store = CurrentBookings(spark, f"{scratch_dir}/store", span=500)
    store.merge(conv.where(F.col("updated_at") < cut))
    first = _table(store.table())
    store.merge(conv.where(F.col("updated_at") >= cut))
    assert store.merge(conv.where(F.col("updated_at") < cut), base_seq=1) == 3
    assert _table(store.table()) == first
