"""Which raw records count: valid visits and the current state of each booking.

These rules are shared by the daily fact and by every report that looks at
individual visits or bookings, so they are defined once here.

* A visit counts when its ``visited_at`` is set and falls on a working day of
  the fiscal years, and its ``ctr_id`` equals a centre id exactly.
* A booking's current state is its version with the latest ``updated_at``.
  It counts when that state is 'booked', its service is a catalogue code, its
  centre is known and its booking date is a working day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.periods import is_working_day, timestamp_in_fiscal_range


def centre_ids(centres: DataFrame) -> DataFrame:
    return centres.select("ctr_id").where(F.col("ctr_id").isNotNull())


def service_codes(services: DataFrame) -> DataFrame:
    return services.select("service").where(F.col("service").isNotNull())


def counted_visits(visits: DataFrame, centres: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Visit rows that count, with their wall-clock ``date``; copies not removed.

    The timestamp bounds are applied to the raw column so Parquet skips row
    groups outside the fiscal years.
    """
    dated = visits.where(timestamp_in_fiscal_range(F.col("visited_at"), cfg)).withColumn(
        "date", F.to_date("visited_at")
    )
    return dated.where(is_working_day(F.col("date"), cfg)).join(
        centre_ids(centres), "ctr_id", "left_semi"
    )


def calendar_visits(visits: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Visits with a time on a working day of the fiscal years, with ``date``; any centre id.

    Reports that group by centre aggregate these first and then keep known
    centres with ``known_centres``, so the largest table is never joined to
    the centre dimension row by row.
    """
    dated = visits.where(
        timestamp_in_fiscal_range(F.col("visited_at"), cfg) & F.col("ctr_id").isNotNull()
    ).withColumn("date", F.to_date("visited_at"))
    return dated.where(is_working_day(F.col("date"), cfg))


def known_centres(df: DataFrame, centres: DataFrame) -> DataFrame:
    """Rows whose ``ctr_id`` equals a centre id exactly."""
    return df.join(centre_ids(centres), "ctr_id", "left_semi")


def current_bookings(
    conversions: DataFrame,
    columns: tuple[str, ...] = ("visit_id", "ctr_id", "service", "status", "booked_at"),
    with_history: bool = False,
) -> DataFrame:
    """One row per ``conv_id`` with the values of its latest version.

    Implemented as ``max_by`` in a single aggregation keyed on ``conv_id``, so
    Spark combines versions map-side before the shuffle. Only ``columns`` are
    carried through the shuffle. With ``with_history`` it also returns
    ``ever_cancelled`` and ``versions`` (distinct ``updated_at`` values).
    """
    cols = [c for c in columns if c not in ("conv_id", "updated_at")]
    latest = F.max_by(F.struct(*cols, "updated_at"), "updated_at").alias("cur")
    aggs = [latest]
    if with_history:
        aggs += [
            F.max((F.col("status") == "cancelled").cast("int")).cast("boolean").alias("ever_cancelled"),
            F.count_distinct("updated_at").cast("int").alias("versions"),
        ]
    out = conversions.groupBy("conv_id").agg(*aggs)
    extra = ["ever_cancelled", "versions"] if with_history else []
    return out.select("conv_id", *[F.col(f"cur.{c}").alias(c) for c in cols], "cur.updated_at", *extra)


def bookings_that_count(cur: DataFrame, centres: DataFrame, services: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Current booking states that count, with ``date`` (the booking date) added."""
    dated = cur.withColumn("date", F.to_date("booked_at"))
    booked = dated.where((F.col("status") == "booked") & is_working_day(F.col("date"), cfg))
    return booked.join(service_codes(services), "service", "left_semi").join(centre_ids(centres), "ctr_id", "left_semi")


def counted_bookings(
    conversions: DataFrame,
    centres: DataFrame,
    services: DataFrame,
    cfg: ReportConfig,
    columns: tuple[str, ...] = ("ctr_id", "service", "status", "booked_at"),
) -> DataFrame:
    """Bookings that count in the daily fact, one row per ``conv_id``.

    Output columns: conv_id, ``columns`` and ``date`` (the booking date).
    """
    need = tuple(dict.fromkeys(("ctr_id", "service", "status", "booked_at") + tuple(columns)))
    cur = current_bookings(conversions, need)
    return bookings_that_count(cur, centres, services, cfg).select("conv_id", *columns, "date")
