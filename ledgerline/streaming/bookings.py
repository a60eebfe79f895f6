"""Booked counts and revenue per centre, day and service from a stream of booking versions.

Each micro-batch is merged into a stored table of current bookings
(``ledgerline.plans.merge``), which tells every changed booking's state before
and after: the batch takes the booking from its old centre-day and adds it to
its new one. Cancelled, reinstated and moved bookings need no other rule;
repeated copies and versions older than the current one change nothing.

Every micro-batch writes the changes of the centre-days that it touches, with
its batch id; their sum is the current count. Micro-batch ``i`` makes commit
``i + 1`` of the table. A replayed batch finds its commit or makes it, writes the
same changes and is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import cents
from ledgerline.operators.activity import bookings_that_count
from ledgerline.operators.fact import unit_prices
from ledgerline.plans.merge import CurrentBookings
from ledgerline.schemas import CONVERSIONS
from ledgerline.streaming.sinks import read_tagged, tagged_writer

PLACE = ["ctr_id", "date", "service"]


def version_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files of booking versions landing under ``source_dir``; a micro-batch takes all that have arrived."""
    return spark.readStream.schema(CONVERSIONS).option("recursiveFileLookup", "true").parquet(source_dir)


def count_changes(moves: DataFrame, centres: DataFrame, services: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Changes of the booked count per centre, day and service from booking states that came (1) or went (-1)."""
    counted = bookings_that_count(moves, centres, services, cfg)
    return counted.groupBy(*PLACE).agg(F.sum("n").alias("change")).where("change != 0")


def start_booked_counts(
    spark: SparkSession,
    source_dir: str,
    centres: DataFrame,
    services: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    cfg: ReportConfig,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that maintains booked counts; results under ``out_dir``."""
    store = CurrentBookings(spark, f"{out_dir}/bookings")

    def write(batch: DataFrame, batch_id: int) -> None:
        if store.log.latest()[0] <= batch_id:
            store.merge(batch)
        changes = count_changes(store.changes(batch_id + 1), centres, services, cfg)
        tagged_writer(f"{out_dir}/changes")(changes, batch_id)

    w = version_stream(spark, source_dir).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return (w.trigger(availableNow=True) if available_now else w).start()


def daily_service_revenue(
    spark: SparkSession, out_dir: str, scenarios: DataFrame, scenario_rates: DataFrame, cfg: ReportConfig
) -> DataFrame:
    """Booked count and base-price revenue per (ctr_id, date, service) with bookings > 0."""
    changes = read_tagged(spark, f"{out_dir}/changes")
    if changes is None:
        return spark.createDataFrame([], "ctr_id string, date date, service string, bookings bigint, revenue decimal(38,2)")
    once = changes.dropDuplicates(["batch_id", *PLACE])
    per = once.groupBy(*PLACE).agg(F.sum("change").alias("bookings")).where("bookings > 0")
    prices = unit_prices(scenarios, scenario_rates).where(F.col("scenario_id") == cfg.base_scenario)
    return per.join(prices.select("service", "unit_price"), "service", "left").select(
        *PLACE, "bookings",
        F.coalesce(cents(F.col("bookings") * F.col("unit_price")), F.lit(0).cast("decimal(38,2)")).alias("revenue"),
    )
