"""A stored current-bookings table kept up to date by merging batches of versions.

The table holds one row per booking (``conv_id``) with the values of its
latest version and the set of distinct ``updated_at`` values seen so far.
Merging is a single aggregation over (stored rows ∪ batch rows) keyed on
``conv_id``: the version with the greatest ``updated_at`` wins and version
sets are unioned. Stale or repeated versions therefore change nothing, and the
final table is the same for every batch split and order.

Each row also tells whether the last merge of its bucket changed the booking,
and its state before. So a commit's changes are read from the folders it wrote,
without a look at the previous commit.

Storage is copy-on-write by bucket: each bucket holds a range of ``span``
booking ids in an immutable folder. Rows are dealt to tasks by slices of these
ranges, once, for both the aggregation and the files. Ids grow with time, so a batch of recent
bookings touches the last buckets and a few older ones for late cancellations.
By default a bucket is what one task handles: wider ones would only rewrite more
rows that a batch leaves as they are. A table keeps the span that it was made with.
A merge rewrites only the buckets its batch touches, writes them to new folders and
then a commit record listing the folder of every bucket; readers use the
folders of the latest commit, so a merge that stops half-way leaves the
previous state in force and can simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from ledgerline.schemas import CONVERSIONS
from ledgerline.sources.ingest import last_number, read_stored

VALUE_COLUMNS = [f.name for f in CONVERSIONS.fields if f.name != "conv_id"]
STATE = StructType([CONVERSIONS[c] for c in ("updated_at", "ctr_id", "service", "status", "booked_at")])
STORED = StructType(
    CONVERSIONS.fields
    + [StructField("seen_versions", ArrayType(TimestampNTZType())), StructField("changed", BooleanType()), StructField("before", STATE)]
)
SPAN = 125_000  # booking ids of a bucket in new tables, and at most of a task
UNRECORDED_SPAN = 1_000_000  # of tables whose commits do not tell it
COMMITS = StructType([StructField("seq", LongType()), StructField("folders", ArrayType(StringType())), StructField("span", LongType())])


class CommitLog:
    """Numbered commit records under ``<root>/_commits``, each listing the table's folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def latest(self) -> tuple[int, list[str] | None, int | None]:
        """Number, folders and span of the latest commit; older records are listed, not read."""
        log = read_stored(self.spark, f"{self.root}/_commits", COMMITS)
        seq = last_number(log, "seq") if log is not None else 0
        if not seq:
            return 0, None, None
        row = log.where(F.col("seq") == seq).first()
        return seq, list(row["folders"]), row["span"]

    def folders_at(self, seq: int) -> list[str] | None:
        if seq <= 0:
            return None
        log = read_stored(self.spark, f"{self.root}/_commits", COMMITS)
        row = log.where(F.col("seq") == seq).limit(1).collect() if log is not None else []
        if not row:
            raise KeyError(f"no commit {seq} under {self.root}")
        return list(row[0]["folders"])

    def new_folder(self, seq: int) -> str:
        return f"{self.root}/snapshot={seq:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, seq: int, folders: list[str], span: int | None) -> None:
        rec = self.spark.createDataFrame([(seq, folders, span)], COMMITS)
        rec.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_commits/seq={seq:08d}")


def merge_versions(stored: DataFrame | None, batch: DataFrame, slice_ids: int) -> DataFrame:
    """Current state per booking from stored rows and a batch of raw versions.

    A task gets whole slices of ``slice_ids`` booking ids.
    """
    names, state = [f.name for f in CONVERSIONS.fields], F.struct(*STATE.names)
    rows = batch.select(*names, F.array("updated_at").alias("seen_versions"), F.lit(None).cast(STATE).alias("before"))
    if stored is not None:
        rows = stored.select(*names, "seen_versions", state.alias("before")).unionByName(rows)
    latest = F.max_by(F.struct(*VALUE_COLUMNS), "updated_at").alias("cur")
    seen = F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_versions")))).alias("seen_versions")
    dealt = rows.withColumn("slice", F.floor(F.col("conv_id") / slice_ids)).repartition("slice")
    merged = dealt.groupBy("slice", "conv_id").agg(latest, seen, F.first("before", ignorenulls=True).alias("before"))
    changed = F.col("before").isNull() | (F.col("cur.updated_at") > F.col("before.updated_at"))
    return merged.select(
        "conv_id", *[F.col(f"cur.{c}").alias(c) for c in VALUE_COLUMNS], "seen_versions",
        changed.alias("changed"), F.when(changed, F.col("before")).alias("before"),
    )


class CurrentBookings:
    """The current-bookings table stored at ``root``; a new one gets buckets of ``span`` booking ids."""

    def __init__(self, spark: SparkSession, root: str, span: int | None = None):
        self.spark, self.span = spark, span
        self.log = CommitLog(spark, root)

    @staticmethod
    def _bucket(span: int) -> F.Column:
        return F.floor(F.col("conv_id") / span).cast("int")

    @staticmethod
    def _bucket_of(folder: str) -> int:
        return int(folder.rstrip("/").rsplit("=", 1)[1])

    def _read(self, folders: list[str] | None) -> DataFrame | None:
        return None if not folders else self.spark.read.schema(STORED).parquet(*folders)

    def stored(self) -> DataFrame | None:
        return self._read(self.log.latest()[1])

    def stored_at(self, seq: int) -> DataFrame | None:
        return self._read(self.log.folders_at(seq))

    def changes(self, seq: int) -> DataFrame:
        """States that commit ``seq`` put in force (``n`` = 1) and those they replaced (``n`` = -1)."""
        written = [f for f in self.log.folders_at(seq) or [] if f"/snapshot={seq:08d}-" in f]
        rows = self._read(written)
        if rows is None:
            return self.spark.createDataFrame([], StructType([*STATE.fields, StructField("n", IntegerType())]))
        states = F.array(F.struct(F.struct(*STATE.names).alias("v"), F.lit(1).alias("n")), F.struct(F.col("before").alias("v"), F.lit(-1).alias("n")))
        return rows.where("changed").select(F.inline(states)).where("v is not null").select("v.*", "n")

    def merge(self, batch: DataFrame, base_seq: int | None = None) -> int:
        """Merge one batch of raw versions into commit ``base_seq`` (default: latest).

        Only the buckets holding the batch's bookings are read and rewritten;
        the list of touched buckets (one number per ``span`` ids) is the only
        thing brought to the driver. Returns the new commit number, always one
        past the latest commit.
        """
        latest, folders, span = self.log.latest()
        span = span or self.span or (UNRECORDED_SPAN if latest else SPAN)
        if base_seq is not None and base_seq != latest:
            folders = self.log.folders_at(base_seq)
        by_bucket = {self._bucket_of(f): f for f in folders or []}
        touched = sorted(r[0] for r in batch.select(self._bucket(span).alias("b")).distinct().collect())
        stored = self._read([by_bucket[b] for b in touched if b in by_bucket])
        merged = merge_versions(stored, batch, min(span, SPAN)).withColumn("bucket", self._bucket(span))
        out = self.log.new_folder(latest + 1)
        merged.write.mode("errorifexists").partitionBy("bucket").parquet(out)
        new = {b: f for b, f in by_bucket.items() if b not in touched}
        new.update({b: f"{out}/bucket={b}" for b in touched})
        self.log.commit(latest + 1, [new[b] for b in sorted(new)], span)
        return latest + 1

    def table(self) -> DataFrame:
        """One row per booking: latest values and the number of distinct versions seen."""
        s = self.stored()
        if s is None:
            empty = StructType(CONVERSIONS.fields + [StructField("versions", IntegerType())])
            return self.spark.createDataFrame([], empty)
        return s.select(*[f.name for f in CONVERSIONS.fields], F.size("seen_versions").cast("int").alias("versions"))
