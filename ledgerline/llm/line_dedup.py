"""Removing lines that many documents share.

Each line is reduced to a hash of its key: the line without white space at its
ends, A-Z lower-cased. The hashes are partitioned by range and sorted by
document and position, so one pass over a sorted run counts the documents of a
line and meets its first occurrence. A line's occurrences are dealt over
several runs by document; their small summaries are added up afterwards, and a
line that stands in a third of all documents loads no single task.

The answer is not text but a bitmap per document, compressed to its runs of
kept lines. Documents that keep everything have none.

Odd input: a null text is one empty line. Rows that repeat a ``doc_id`` and its
text are one document; rows that share a ``doc_id`` or lack one, but differ in
text, are different documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import lower_ascii, saved, text_key, with_document_facts

WHITE_SPACE = " \t\n\x0b\x0c\r"
SHARES = 64  # runs that the occurrences of one line are dealt over


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def shared_line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Return ``doc_id, text_key, n_dropped, kept`` of each document that loses lines.

    A line whose key has ``min_chars`` characters and stands in ``min_docs``
    documents goes everywhere; with ``keep_first`` it stays where it stands
    first, by ``doc_id`` and position. ``kept`` lists the remaining runs of
    lines as ``start`` and ``end`` (exclusive), counted from 0.
    """
    of_doc = ["doc_id", "text_key"]
    key = lower_ascii(F.btrim("line", F.lit(WHITE_SPACE)))
    lines = saved(
        docs.select("doc_id", text_key(F.col("text")).alias("text_key"), text_lines(F.col("text")).alias("lines"))
        .select(*of_doc, F.size("lines").alias("n_lines"), F.posexplode("lines").alias("pos", "line"))
        .withColumn("key", key)
        .where(F.length("key") >= min_chars)
        .select(
            F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"),
            F.pmod(F.xxhash64(*of_doc), F.lit(SHARES)).alias("share"), *of_doc, "pos", "n_lines",
        ),
        "line-hashes",
    )
    run = Window.partitionBy("hash", "check", "share").orderBy(*of_doc, "pos")
    met = F.struct(*of_doc)
    occurrences = lines.repartitionByRange("hash", "share").withColumn("new_doc", ~F.lag(met).over(run).eqNullSafe(met))
    shared = (
        occurrences.groupBy("hash", "check", "share")
        .agg(F.count_if("new_doc").alias("docs"), F.min(F.struct(*of_doc, "pos")).alias("first"))
        .groupBy("hash", "check")
        .agg(F.sum("docs").alias("docs"), F.min("first").alias("first"))
        .where(F.col("docs") >= min_docs)
    )
    dropped = lines.join(saved(shared, "shared-lines"), ["hash", "check"])
    if keep_first:
        dropped = dropped.where(~F.struct(*of_doc, "pos").eqNullSafe(F.col("first")))
    per_doc = dropped.groupBy(*of_doc).agg(F.array_sort(F.collect_set("pos")).alias("gone"), F.max("n_lines").alias("n_lines"))
    run_after = lambda i: F.struct(
        F.when(i == 0, 0).otherwise(F.get("gone", i - 1) + 1).alias("start"), F.coalesce(F.get("gone", i), "n_lines").alias("end")
    )
    runs = F.transform(F.sequence(F.lit(0), F.size("gone")), run_after)
    return per_doc.select(
        *of_doc, F.size("gone").cast("long").alias("n_dropped"), F.filter(runs, lambda r: r["end"] > r["start"]).alias("kept")
    )


def kept_text(text: Column, kept: Column) -> Column:
    """The lines of ``text`` in the runs ``kept``; all of it where that is null."""
    lines = text_lines(text)
    runs = F.transform(kept, lambda r: F.slice(lines, r["start"] + 1, r["end"] - r["start"]))
    return F.when(kept.isNull(), text).otherwise(F.concat_ws("\n", F.flatten(runs)))


def drop_shared_lines(docs: DataFrame, bitmaps: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with the lines left out that ``bitmaps`` drops.

    Also returns the name of an added column, the number of dropped lines.
    """
    joined, name = with_document_facts(docs, bitmaps, "left")
    out = joined.withColumn("text", kept_text(F.col("text"), F.col(name["kept"])))
    out = out.withColumn(name["n_dropped"], F.coalesce(name["n_dropped"], F.lit(0).cast("long")))
    return out.select(*docs.columns, name["n_dropped"]), name["n_dropped"]
