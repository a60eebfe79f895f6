"""Streaming jobs over small made-up record files, with a stop and restart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.config import ReportConfig
from ledgerline.plans.merge import CurrentBookings
from ledgerline.schemas import CONVERSIONS, VISITS
from ledgerline.streaming import bookings as bstream
from ledgerline.streaming import visits as vstream

from . import fixtures as fx

T = dt.datetime


def _visit_rows():
    # Made-up visit records for the test: A and B are centres, "a " is not.
    day = T(2025, 9, 15, 10)
    return [
        [
            (1, "A", day, day + dt.timedelta(minutes=5), 7, None),
            (2, "A", day, day + dt.timedelta(minutes=6), None, None),
            (2, "A", day, day + dt.timedelta(minutes=6), None, None),  # re-sent copy
            (3, "a ", day, day + dt.timedelta(minutes=7), None, None),
            (4, "B", T(2025, 9, 14, 11), T(2025, 9, 14, 11, 5), None, None),  # a Sunday
        ],
        [
            (5, "A", day, T(2025, 9, 20, 9), None, None),  # five days late
            (2, "A", day, day + dt.timedelta(minutes=6), None, None),  # copy in the same arrival window
            (6, "B", T(2025, 9, 16, 12), T(2025, 9, 16, 12, 1), None, None),
        ],
    ]


def test_walk_ins_stream_survives_restart(spark, scratch_dir):
    batches = _visit_rows()
    src, out, chk = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/chk"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, VISITS).coalesce(1).write.parquet(f"{src}/part-{i}")
        q = vstream.start_centre_day_walk_ins(spark, src, fx.centres(spark), out, chk, ReportConfig())
        q.awaitTermination()
    got = {(r.ctr_id, r.date): r.walk_ins for r in vstream.centre_day_walk_ins(spark, out).collect()}
    assert got == {("A", dt.date(2025, 9, 15)): 3, ("B", dt.date(2025, 9, 16)): 1}


def test_late_cutoff_sets_late_records_aside(spark, scratch_dir):
    src, out, chk = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/chk"
    for i, rows in enumerate(_visit_rows()):
        spark.createDataFrame(rows, VISITS).coalesce(1).write.parquet(f"{src}/part-{i}")
        vstream.start_hourly_footfall(spark, src, fx.centres(spark), out, chk).awaitTermination()
    got = {(r.ctr_id, r.hour_start): r.visits for r in vstream.hourly_footfall(spark, out).collect()}
    assert got == {
        ("A", dt.datetime(2025, 9, 15, 10)): 2,
        ("B", dt.datetime(2025, 9, 14, 11)): 1,
        ("B", dt.datetime(2025, 9, 16, 12)): 1,
    }
    assert [r.visit_id for r in vstream.late_visits(spark, out).collect()] == [5]


def test_booking_stream_applies_cancellations(spark, scratch_dir):
    d = T(2025, 9, 15, 12)
    # Made-up booking versions for the test.
    first = [
        (10, 1, "A", "sa", "booked", d, d + dt.timedelta(minutes=1), None),
        (11, 1, "A", "fl", "booked", d, d + dt.timedelta(minutes=1), None),
        (12, 2, "B", "sa", "booked", d, d + dt.timedelta(minutes=2), None),
    ]
    second = [
        (11, 1, "A", "fl", "cancelled", d, d + dt.timedelta(days=2), None),
        (12, 2, "B", "sa", "cancelled", d, d + dt.timedelta(days=2), None),
        (10, 1, "A", "sa", "booked", d, d + dt.timedelta(minutes=1), None),  # repeated copy
    ]
    third = [(12, 2, "B", "sa", "booked", d, d + dt.timedelta(days=3), None)]  # reinstated
    # Booking 10 moves to the next day; a late copy of its first version changes nothing.
    moved = d + dt.timedelta(days=1)
    fourth = [(10, 1, "A", "sa", "booked", moved, d + dt.timedelta(days=4), None), first[0]]
    src, out, chk = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/chk"
    centres, services = fx.centres(spark), fx.services(spark)
    for i, rows in enumerate([first, second, third, fourth]):
        spark.createDataFrame(rows, CONVERSIONS).coalesce(1).write.parquet(f"{src}/part-{i}")
        bstream.start_booked_counts(spark, src, centres, services, out, chk, ReportConfig()).awaitTermination()
    changes = spark.read.parquet(f"{out}/changes")
    by_batch = {i: {(r.ctr_id, r.date.day, r.service, r.change) for r in changes.where(f"batch_id = {i}").collect()} for i in range(4)}
    assert by_batch == {
        0: {("A", 15, "sa", 1), ("A", 15, "fl", 1), ("B", 15, "sa", 1)},
        1: {("A", 15, "fl", -1), ("B", 15, "sa", -1)},
        2: {("B", 15, "sa", 1)},
        3: {("A", 15, "sa", -1), ("A", 16, "sa", 1)},
    }
    changes.where("batch_id = 3").write.mode("append").parquet(f"{out}/changes")  # a batch replayed after a stop
    res = bstream.daily_service_revenue(spark, out, fx.scenarios(spark), fx.scenario_rates(spark), ReportConfig())
    got = {(r.ctr_id, r.date.day, r.service): (r.bookings, r.revenue) for r in res.collect()}
    assert got == {("A", 16, "sa"): (1, Decimal("150000.00")), ("B", 15, "sa"): (1, Decimal("150000.00"))}


def test_walk_ins_count_in_any_order_and_number_of_files(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    rows = [row for batch in _visit_rows() for row in batch]
    for i, row in enumerate(reversed(rows)):  # the oldest records come last
        spark.createDataFrame([row], VISITS).coalesce(1).write.parquet(f"{src}/part-{i}")
    vstream.start_centre_day_walk_ins(spark, src, fx.centres(spark), f"{scratch_dir}/out", f"{scratch_dir}/chk", ReportConfig()).awaitTermination()
    days = {(r.ctr_id, r.date): r.walk_ins for r in vstream.centre_day_walk_ins(spark, f"{scratch_dir}/out").collect()}
    assert days == {("A", dt.date(2025, 9, 15)): 3, ("B", dt.date(2025, 9, 16)): 1}


def test_files_that_arrive_together_are_counted_once(spark, scratch_dir):
    src, out, centres = f"{scratch_dir}/src", f"{scratch_dir}/out", fx.centres(spark)
    for i, arrival in enumerate(reversed(_visit_rows())):  # the older records come last
        for k, row in enumerate(arrival):
            spark.createDataFrame([row], VISITS).coalesce(1).write.parquet(f"{src}/part-{i}-{k}")
        vstream.start_centre_day_walk_ins(spark, src, centres, f"{out}/days", f"{scratch_dir}/days", ReportConfig()).awaitTermination()
        vstream.start_hourly_footfall(spark, src, centres, f"{out}/hours", f"{scratch_dir}/hours").awaitTermination()
    days = {(r.ctr_id, r.date.day): r.walk_ins for r in vstream.centre_day_walk_ins(spark, f"{out}/days").collect()}
    assert days == {("A", 15): 3, ("B", 16): 1}
    hours = {(r.ctr_id, r.hour_start.day): r.visits for r in vstream.hourly_footfall(spark, f"{out}/hours").collect()}
    assert hours == {("A", 15): 2, ("B", 14): 1, ("B", 16): 1}
    for name in ("days", "hours"):  # one count per arrival, not per file
        assert spark.read.parquet(f"{out}/{name}/updates").select("batch_id").distinct().count() == 2


def test_bookings_of_an_interrupted_batch_change_counts_once(spark, scratch_dir):
    d = T(2025, 9, 15, 12)
    versions = [(i, 1, "A", "sa", "booked", d, d + dt.timedelta(minutes=i), None) for i in range(3)]  # made up for the test
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    for row in versions:
        spark.createDataFrame([row], CONVERSIONS).coalesce(1).write.parquet(f"{src}/part-{row[0]}")
    # The stop came after the merge and before the changes were written.
    CurrentBookings(spark, f"{out}/bookings").merge(spark.createDataFrame(versions, CONVERSIONS))
    bstream.start_booked_counts(spark, src, fx.centres(spark), fx.services(spark), out, f"{scratch_dir}/chk", ReportConfig()).awaitTermination()
    assert [(r.batch_id, r.change) for r in spark.read.parquet(f"{out}/changes").collect()] == [(0, 3)]


def test_footfall_keeps_no_batch_in_memory(spark, scratch_dir, monkeypatch):
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *_: kept.append(df) or df)
    rows = [(i, "A", T(2025, 9, 15 + i % 2, 10), T(2025, 9, 15 + i % 2, 11), None, None) for i in range(400)]  # made up
    spark.createDataFrame(rows, VISITS).repartition(20).write.parquet(f"{scratch_dir}/src")
    out = f"{scratch_dir}/out"
    vstream.start_hourly_footfall(spark, f"{scratch_dir}/src", fx.centres(spark), out, f"{scratch_dir}/chk").awaitTermination()
    assert [r.visits for r in vstream.hourly_footfall(spark, out).collect()] == [200, 200]
    assert len(spark.read.parquet(f"{out}/visits").inputFiles()) <= 8 and not kept
