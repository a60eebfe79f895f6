"""Declared schemas of the raw input tables.

Raw files are read against these schemas; a file whose columns or types differ
is rejected before any work starts (see ``ledgerline.sources.tables``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(6, 4)
# Sums and derived amounts are carried at full precision with cents.
AMOUNT = DecimalType(38, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


CENTRES = _schema(
    ("ctr_id", StringType()),
    ("centre", StringType()),
    ("state", StringType()),
    ("area", IntegerType()),
)

VISITS = _schema(
    ("visit_id", LongType()),
    ("ctr_id", StringType()),
    ("visited_at", TimestampNTZType()),
    ("recorded_at", TimestampNTZType()),
    ("visitor_id", LongType()),
    ("remarks", StringType()),
)

CONVERSIONS = _schema(
    ("conv_id", LongType()),
    ("visit_id", LongType()),
    ("ctr_id", StringType()),
    ("service", StringType()),
    ("status", StringType()),
    ("booked_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
    ("note", StringType()),
)

SERVICES = _schema(
    ("service", StringType()),
    ("service_name", StringType()),
    ("position", IntegerType()),
)

SCENARIOS = _schema(
    ("scenario_id", StringType()),
    ("description", StringType()),
    ("ticket_size", MONEY),
    ("mgr_salary", MONEY),
    ("coach_salary", MONEY),
    ("n_coaches", IntegerType()),
    ("bda_salary", MONEY),
    ("admin_salary", MONEY),
    ("rent_per_sqft", MONEY),
    ("utilities", MONEY),
    ("marketing", MONEY),
    ("misc", MONEY),
)

SCENARIO_RATES = _schema(
    ("scenario_id", StringType()),
    ("service", StringType()),
    ("price_fraction", RATE),
    ("conversion_rate", RATE),
)

RAW_TABLES: dict[str, StructType] = {
    "centres": CENTRES,
    "visits": VISITS,
    "conversions": CONVERSIONS,
    "services": SERVICES,
    "scenarios": SCENARIOS,
    "scenario_rates": SCENARIO_RATES,
}
