"""Walk-in counts maintained from a stream of visit records.

Records arrive days after the visit, in any order, and copies are sent again.
Each micro-batch stores its visits by date, then counts the different visit ids
of the dates it touched anew. A copy or a replayed batch changes no count, and
nothing is dropped for being late. Counts are written with the batch's id
(``ledgerline.streaming.sinks``); the latest one of a key holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.config import ReportConfig
from ledgerline.functions.periods import is_working_day
from ledgerline.operators.activity import centre_ids
from ledgerline.schemas import VISITS
from ledgerline.streaming.sinks import latest_per_key, read_tagged, tagged_writer


def visit_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visit files landing under ``source_dir`` (any depth), read with the declared schema.

    A micro-batch takes all files that have arrived, so a day is counted anew
    once per arrival, not once per file.
    """
    return spark.readStream.schema(VISITS).option("recursiveFileLookup", "true").parquet(source_dir)


def _recount(visits: DataFrame, batch_id: int, out_dir: str, keys: list[str], name: str) -> None:
    """Store a batch's ``visit_id, date`` and ``keys``, and count the dates it touches."""
    by_date = visits.repartition("date", F.pmod("visit_id", F.lit(4)))  # at most four files per date, without a pass to sample ranges
    by_date.write.mode("append").partitionBy("date").parquet(f"{out_dir}/visits")
    days = [r[0] for r in visits.select("date").distinct().collect()]  # at most the calendar's
    if days:
        stored = visits.sparkSession.read.schema(visits.schema).parquet(f"{out_dir}/visits").where(F.col("date").isin(days))
        # Almost all stored ids differ, so rows are dealt by key once instead of by id and then by key.
        counts = stored.repartition(*keys).groupBy(*keys).agg(F.count_distinct("visit_id").alias(name))
        tagged_writer(f"{out_dir}/updates")(counts, batch_id)


def _hour_start(ts: F.Column) -> F.Column:
    """The wall-clock hour of a timestamp without time zone, staying zone-free."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def _known_centre(stream: DataFrame, centres: DataFrame) -> DataFrame:
    """Stream-static semi join on the exact centre id."""
    return stream.join(centre_ids(centres), "ctr_id", "left_semi")


def start_centre_day_walk_ins(
    spark: SparkSession,
    source_dir: str,
    centres: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    cfg: ReportConfig,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the walk-ins-per-centre-day stream; results under ``out_dir``."""
    dated = visit_stream(spark, source_dir).withColumn("date", F.to_date("visited_at"))
    counted = _known_centre(dated.where(is_working_day(F.col("date"), cfg)), centres).select("visit_id", "ctr_id", "date")
    w = counted.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: _recount(batch, batch_id, out_dir, ["ctr_id", "date"], "walk_ins")
    )
    return (w.trigger(availableNow=True) if available_now else w).start()


def centre_day_walk_ins(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current walk-ins per (ctr_id, date) from the stream's output."""
    t = read_tagged(spark, f"{out_dir}/updates")
    if t is None:
        return spark.createDataFrame([], "ctr_id string, date date, walk_ins bigint")
    return latest_per_key(t, ["ctr_id", "date"], ["walk_ins"]).select("ctr_id", "date", "walk_ins")


def start_hourly_footfall(
    spark: SparkSession,
    source_dir: str,
    centres: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "48 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly footfall per centre, counting records that arrive within ``lateness``.

    Later records are set aside, each visit id once, under ``out_dir/late``.
    Both outputs come from one query, so they share one checkpoint.
    """
    v = visit_stream(spark, source_dir)
    late = F.col("recorded_at") > F.col("visited_at") + F.expr(f"INTERVAL {lateness}")
    tagged = v.withColumn("is_late", F.coalesce(late, F.lit(False)))

    def write(batch: DataFrame, batch_id: int) -> None:
        # The files are read again for each output: with few columns that costs less than keeping the batch.
        late_rows = batch.where("is_late").drop("is_late")
        tagged_writer(f"{out_dir}/late")(late_rows, batch_id)
        on_time = _known_centre(batch.where(~F.col("is_late") & F.col("visited_at").isNotNull()), centres)
        hours = on_time.select("visit_id", "ctr_id", _hour_start(F.col("visited_at")).alias("hour_start"), F.to_date("visited_at").alias("date"))
        _recount(hours, batch_id, out_dir, ["ctr_id", "hour_start"], "visits")

    w = tagged.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return (w.trigger(availableNow=True) if available_now else w).start()


def hourly_footfall(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current visits per (ctr_id, hour_start) from the stream's output."""
    t = read_tagged(spark, f"{out_dir}/updates")
    if t is None:
        return spark.createDataFrame([], "ctr_id string, hour_start timestamp_ntz, visits bigint")
    return latest_per_key(t, ["ctr_id", "hour_start"], ["visits"])


def late_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records that arrived after the lateness limit, one row per visit id."""
    t = read_tagged(spark, f"{out_dir}/late")
    if t is None:
        return spark.createDataFrame([], VISITS)
    return t.drop("batch_id").dropDuplicates(["visit_id"])
