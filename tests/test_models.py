"""Forecast, propensity model and segments: brute-force and held-out checks."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.plans import reports as R
from .conftest import data_dir


def _fact_from_walk_ins(spark, rows):
    """A minimal fact: (ctr_id, date, walk_ins) with zero bookings."""
    cfg = ReportConfig()
    from ledgerline.functions.periods import period_columns
    from ledgerline.operators.fact import fact_columns

    zero = Decimal(0)
    data = [(d, c, c, "S", 100, w, 0, 0, 0, 0, 0, zero, zero, zero, zero, zero, zero) for c, d, w in rows]
    df = spark.createDataFrame(
        data,
        "date date, ctr_id string, centre string, state string, area int, walk_ins bigint, sa bigint, fl bigint, "
        "ff bigint, fh bigint, l1 bigint, sa_rev decimal(38,2), fl_rev decimal(38,2), ff_rev decimal(38,2), "
        "fh_rev decimal(38,2), l1_rev decimal(38,2), total_rev decimal(38,2)",
    )
    return df.withColumns(period_columns(F.col("date"))).select(*fact_columns(cfg)), cfg


def test_propensity_scores_every_counted_visit(spark):
    d = data_dir("sf0.01")
    scored = R.booking_propensity(spark, d)
    fact_walk_ins = R.daily_fact(spark, d).agg(F.sum("walk_ins")).collect()[0][0]
    assert scored.count() == fact_walk_ins
    assert scored.select("visit_id").distinct().count() == fact_walk_ins
    bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1) | F.col("probability").isNull())
    assert bad.count() == 0


def test_propensity_held_out_log_loss_not_worse_than_base_rate(spark):
    d = data_dir("sf0.01")
    scored = R.booking_propensity(spark, d)
    base = scored.where("in_training").agg(F.avg("label")).collect()[0][0]
    held = scored.where(~F.col("in_training"))
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-9)), F.lit(1 - 1e-9))
    ll = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    ll_base = -(F.col("label") * math.log(base) + (1 - F.col("label")) * math.log(1 - base))
    model_ll, base_ll = held.agg(F.avg(ll), F.avg(ll_base)).collect()[0]
    assert model_ll < base_ll, (model_ll, base_ll)


def test_segments_cover_every_centre_year_once(spark):
    d = data_dir("sf0.01")
    seg = R.centre_segments(spark, d)
    keys = seg.select("fiscal_year", "ctr_id")
    assert keys.count() == keys.distinct().count() == 32
    assert seg.where(F.col("segment").isNull()).count() == 0
    assert 1 < seg.select("segment").distinct().count() <= 4
