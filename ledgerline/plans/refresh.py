"""Keep a stored daily fact current as visits and booking versions arrive in batches.

State lives under one folder:

* ``visits/``: every received visit record (the columns the fact needs),
  append-only and partitioned by visit date. Copies are harmless because
  walk-ins count distinct visit ids.
* ``bookings/``: the current-bookings table (``ledgerline.plans.merge``).
* ``fact/``: immutable month folders of the fact. A batch writes new folders
  only for the calendar months it touches.
* ``_commits/``: one record per applied batch listing the folder of every
  month of the fact and the bookings commit it was built from.

A batch touches only the centre-days it can change: the days of its visits,
and the old and new days of every booking it carries a version for. Walk-ins
of those days are recounted from the stored visits (the date filter prunes
visit partitions). Booking counts change by deltas: each booking that the
batch changes takes away its counted placement before the merge and adds its
counted placement after it; the merged buckets hold both.
Revenue is re-priced from the new counts. The new rows replace their
centre-days in the months they fall in; other months are carried over by
reference, unread and unwritten. The batch is committed last, so a stop at any point
leaves the previous commit in force; a restart re-applies the uncommitted
batch from that commit, and committed batches are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType

from ledgerline.config import ReportConfig
from ledgerline.operators.activity import bookings_that_count, counted_visits
from ledgerline.operators.calendar import centre_day_grid
from ledgerline.operators.fact import assemble_fact, base_prices, fact_columns, fact_long, price_bookings, price_counts
from ledgerline.plans.merge import CurrentBookings
from ledgerline.sources.ingest import last_number, read_stored
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sources.tables import Tables

REFRESH_COMMITS = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("bookings_seq", LongType()),
        StructField("fact_months", ArrayType(StringType())),
    ]
)
VISIT_COLUMNS = ["visit_id", "ctr_id", "visited_at", "recorded_at"]


class FactRefresh:
    """Applies numbered batches to the stored fact under ``root``."""

    def __init__(self, spark: SparkSession, dims: Tables, root: str, cfg: ReportConfig):
        self.spark, self.dims, self.cfg = spark, dims, cfg
        self.root = root.rstrip("/")
        self.bookings = CurrentBookings(spark, f"{self.root}/bookings")
        ensure_checkpoint_dir(spark)

    # ------------------------------------------------------------ state

    def _commits(self) -> DataFrame | None:
        return read_stored(self.spark, f"{self.root}/_commits", REFRESH_COMMITS)

    def last_commit(self) -> tuple[int, list[str] | None, int]:
        """(batch_id, month folders of the fact, bookings commit) of the latest applied batch; older records are listed, not read."""
        log = self._commits()
        batch = last_number(log, "batch") if log is not None else 0
        if not batch:
            return 0, None, 0
        r = log.where(F.col("batch") == batch).first()
        return r["batch_id"], list(r["fact_months"]), r["bookings_seq"]

    def fact(self) -> DataFrame:
        """The stored fact of the latest commit (the zero-filled grid before any batch)."""
        _, months, _ = self.last_commit()
        if months is None:
            return self._empty_fact()
        return self._read_months(months)

    def _read_months(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*folders).select(*fact_columns(self.cfg))

    def _calendar_months(self) -> list[int]:
        """yyyymm of every calendar month in the configured fiscal years."""
        out, y, m = [], self.cfg.first_day.year, self.cfg.first_day.month
        start = self.cfg.fiscal_start_month
        while (y, m) < (self.cfg.end_day.year, self.cfg.end_day.month):
            if (y if m >= start else y - 1) in self.cfg.fiscal_years:
                out.append(y * 100 + m)
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out

    @staticmethod
    def _month_of(path: str) -> int:
        return int(path.rstrip("/").rsplit("=", 1)[1])

    def _empty_fact(self) -> DataFrame:
        grid = centre_day_grid(self.dims.centres, self.cfg)
        empty_walk = grid.select("date", "ctr_id", F.lit(None).cast("long").alias("walk_ins")).limit(0)
        empty_books = price_bookings(
            grid.select("date", "ctr_id", F.lit(None).cast("string").alias("service")).limit(0),
            base_prices(self.dims, self.cfg),
            self.cfg,
        )
        return assemble_fact(grid, empty_walk, empty_books, self.cfg)

    # ------------------------------------------------------------ batches

    def apply(self, batch_id: int, visits: DataFrame, conversions: DataFrame) -> bool:
        """Apply batch ``batch_id`` unless it is already committed; True when applied.

        Batches must be applied in increasing id order.
        """
        last, folders, bookings_seq = self.last_commit()
        if batch_id <= last:
            return False
        cfg, dims = self.cfg, self.dims

        # 1. Store the batch's visit records (re-appending after a stop is harmless).
        v = visits.select(*VISIT_COLUMNS).withColumn("visit_date", F.to_date("visited_at"))
        # Dealt by date, a date has few files however many the batch comes in. Rebalancing splits
        # busy dates from the sizes of the shuffle, without a first pass over the batch to sample ranges.
        dealt = v.hint("rebalance", F.col("visit_date"))
        dealt.write.mode("append").partitionBy("visit_date").parquet(f"{self.root}/visits")

        # 2. Merge booking versions on top of the bookings state of the last commit.
        new_seq = self.bookings.merge(conversions, base_seq=bookings_seq)

        # 3. Booking count deltas and the centre-days this batch can change.
        moves = bookings_that_count(self.bookings.changes(new_seq), dims.centres, dims.services, cfg)
        deltas = moves.groupBy("date", "ctr_id", "service").agg(F.sum("n").alias("n")).where(F.col("n") != 0)
        deltas = deltas.checkpoint()
        visit_keys = counted_visits(visits.select(*VISIT_COLUMNS), dims.centres, cfg).select("date", "ctr_id")
        keys = visit_keys.unionByName(deltas.select("date", "ctr_id")).distinct()
        # The keys feed several joins; a reliable checkpoint computes them once.
        keys = keys.checkpoint()

        # 4. New rows for those keys: recounted walk-ins, old counts plus deltas.
        days = [r[0] for r in keys.select("date").distinct().collect()]  # at most the calendar's
        if folders is None:
            old_rows, kept, touched = self._empty_fact(), {}, self._calendar_months()
        else:
            by_month = {self._month_of(f): f for f in folders}
            touched = sorted({d.year * 100 + d.month for d in days})
            old_rows = self._read_months([by_month[m] for m in touched if m in by_month]) if touched else None
            kept = {m: f for m, f in by_month.items() if m not in touched}
        stored = StructType([*visits.select(*VISIT_COLUMNS).schema.fields, StructField("visit_date", DateType())])
        stored_visits = self.spark.read.schema(stored).parquet(f"{self.root}/visits")
        walk = (
            stored_visits.where(F.col("visit_date").isin(days)).join(keys.withColumnRenamed("date", "visit_date"), ["visit_date", "ctr_id"], "left_semi")
            .select("visit_id", "ctr_id", "visited_at")
            .transform(lambda d: counted_visits(d, dims.centres, cfg))
            .groupBy("date", "ctr_id")
            .agg(F.count_distinct("visit_id").alias("walk_ins"))
        )
        grid = keys.join(dims.centres.select("ctr_id", "centre", "state", "area"), "ctr_id").select(
            "date", "ctr_id", "centre", "state", "area"
        )
        if old_rows is None:
            # Nothing this batch can change: record it with the same months.
            self._commit(batch_id, new_seq, list(folders))
            return True
        else:
            old_k = old_rows.join(keys, ["date", "ctr_id"], "left_semi")
            old_counts = fact_long(old_k, cfg).select("date", "ctr_id", "service", F.col("bookings").alias("n"))
            counts = old_counts.unionByName(deltas).groupBy("date", "ctr_id", "service").agg(F.sum("n").alias("n"))
            books = price_counts(counts, base_prices(dims, cfg), cfg)
            fresh = assemble_fact(grid, walk, books, cfg)

        # 5. Rewrite only the touched months (all months on the first batch).
        new_rows = old_rows.join(keys, ["date", "ctr_id"], "left_anti").unionByName(fresh)
        out = f"{self.root}/fact/batch={batch_id:08d}-{new_seq:08d}"
        # Few files per month; a large month is split over several tasks. Sampling ranges
        # instead would compute the new rows twice.
        dealt = new_rows.withColumn("ym", F.year("date") * 100 + F.month("date")).hint("rebalance", F.col("ym"))
        dealt.write.mode("errorifexists").partitionBy("ym").parquet(out)
        months = dict(kept)
        for m in touched:
            months[m] = f"{out}/ym={m}"

        # 6. Commit the batch.
        self._commit(batch_id, new_seq, [months[m] for m in sorted(months)])
        return True

    def _commit(self, batch_id: int, bookings_seq: int, month_folders: list[str]) -> None:
        rec = self.spark.createDataFrame([(batch_id, bookings_seq, month_folders)], REFRESH_COMMITS)
        rec.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_commits/batch={batch_id:08d}")

    def run(self, batches: Iterable[tuple[int, DataFrame, DataFrame]]) -> DataFrame:
        """Apply batches in order, skipping committed ones; return the stored fact."""
        for batch_id, visits, conversions in batches:
            self.apply(batch_id, visits, conversions)
        return self.fact()
