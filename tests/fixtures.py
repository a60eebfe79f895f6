"""Small hand-built tables with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import CENTRES, SCENARIO_RATES, SCENARIOS, SERVICES

UNIT = {"sa": 150000, "fl": 10500, "ff": 3000, "fh": 18000, "l1": 90000}
SERVICE_ROWS = [("sa", "Core", 1), ("fl", "Loan", 2), ("ff", "Exchange", 3), ("fh", "Housing", 4), ("l1", "Membership", 5)]
RATE_ROWS = [("sa", "1.0", "0.30"), ("fl", "0.07", "0.40"), ("ff", "0.02", "0.40"), ("fh", "0.12", "0.40"), ("l1", "0.60", "0.10")]

# Sparse facts: (date, centre, walk_ins, sa, fl, ff, fh, l1, expected total_rev).
HAND_ROWS = [
    (dt.date(2025, 6, 30), "A", 10, 3, 4, 4, 4, 1, 666000),
    (dt.date(2025, 9, 1), "A", 12, 4, 5, 3, 6, 1, 859500),
    (dt.date(2025, 9, 1), "B", 10, 2, 3, 5, 4, 1, 508500),
    (dt.date(2025, 9, 2), "B", 11, 0, 0, 0, 0, 0, 0),
    (dt.date(2025, 9, 13), "A", 11, 3, 4, 4, 5, 2, 774000),
    (dt.date(2025, 9, 15), "A", 10, 2, 4, 0, 3, 1, 486000),
    (dt.date(2025, 9, 15), "B", 12, 4, 6, 0, 5, 1, 843000),
    (dt.date(2025, 9, 16), "B", 10, 3, 3, 3, 3, 1, 634500),
    (dt.date(2026, 1, 2), "A", 12, 5, 4, 6, 4, 1, 972000),
]
AREAS = {"A": 4000, "B": 500, "C": 600}


def services(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SERVICE_ROWS, SERVICES)


def scenarios(spark: SparkSession) -> DataFrame:
    row = ("base", "Planning defaults", *[Decimal(x) for x in ("150000", "80000", "45000")], 3,
           *[Decimal(x) for x in ("40000", "25000", "120", "15000", "20000", "10000")])
    return spark.createDataFrame([row], SCENARIOS)


def scenario_rates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("base", s, Decimal(p), Decimal(r)) for s, p, r in RATE_ROWS], SCENARIO_RATES)


def centres(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c, c, "S1", a) for c, a in AREAS.items()], CENTRES)


def hand_fact(spark: SparkSession) -> DataFrame:
    """The sparse fact rows, priced at the default unit prices, with period tags."""
    from pyspark.sql import functions as F

    from ledgerline.functions.periods import period_columns

    rows = []
    for d, c, wi, *counts, _ in HAND_ROWS:
        revs = [Decimal(n * UNIT[s]) for n, s in zip(counts, UNIT)]
        rows.append((d, c, c, "S1", AREAS[c], wi, *counts, *revs, sum(revs)))
    cols = (
        "date date, ctr_id string, centre string, state string, area int, walk_ins bigint, "
        "sa bigint, fl bigint, ff bigint, fh bigint, l1 bigint, sa_rev decimal(38,2), fl_rev decimal(38,2), "
        "ff_rev decimal(38,2), fh_rev decimal(38,2), l1_rev decimal(38,2), total_rev decimal(38,2)"
    )
    df = spark.createDataFrame(rows, cols).withColumns(period_columns(F.col("date")))
    from ledgerline.config import ReportConfig
    from ledgerline.operators.fact import fact_columns

    return df.select(*fact_columns(ReportConfig()))
