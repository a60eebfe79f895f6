"""Finding benchmark passages in training documents.

Documents and benchmark items are cut into runs of words. Winnowing keeps the
smallest hash of every few neighbouring runs as a fingerprint; two texts that
share a passage of ``window`` words share a fingerprint for certain, while only
a fraction of all runs is ever compared. Shared fingerprints join documents to
items. Each hit is then extended: the document's words are compared with all
windows of the item, which settles what is copied and how far it reaches.

A bitmap of fixed size, made of the benchmark's fingerprints, discards most of a
document's fingerprints before the join. However full it gets, it loses none.

Odd input: a null text has no words. An item with fewer than ``window`` words is
one window; one without words occurs nowhere. Items without id still mark
words, but have no id to report; items that share an id count as one. Repeated
rows of documents each get their result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.key_filter import KeyFilter
from ledgerline.llm.tables import in_small_batches, saved, text_key
from ledgerline.llm.words import ALPHANUMERIC, Words, hash_words, long_lists, row_slices, shingle_hashes

RUN = 5  # words in a fingerprinted run


def fingerprints(words: Words, window: int) -> Words:
    """The smallest run hash in each window of words; texts shorter than a window have none."""
    runs = shingle_hashes(words, RUN)
    span = window - RUN + 1  # runs in a window
    bounds = np.concatenate([[0], np.cumsum(np.maximum(words.counts - window + 1, 0))])
    if not bounds[-1]:
        return Words(np.empty(0, np.uint64), bounds)
    least = sliding_window_view(runs.hashes, span).min(axis=1)
    counts = np.diff(bounds)
    least = least[np.repeat(runs.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])]
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    new[bounds[:-1][counts > 0]] = True
    return Words(least[new], np.concatenate([[0], np.cumsum(new)])[bounds])


def _benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id, n_words, windows, prints``: an item's window hashes and its fingerprints."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in row_slices(whole, "text")):
            words = hash_words(batch["text"], ALPHANUMERIC)
            windows, prints = shingle_hashes(words, window), fingerprints(words, window)
            columns = [batch["item_id"], pa.array(words.counts)]
            columns += [long_lists(x.hashes, x.bounds) for x in (windows, prints)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "n_words", "windows", "prints"])

    items = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(
        read, "item_id string, n_words long, windows array<long>, prints array<long>"
    )
    # A short item has one window, which stands for itself.
    return saved(items.where("n_words > 0").withColumn("prints", F.when(F.col("n_words") < window, F.col("windows")).otherwise(F.col("prints"))), "benchmark-items")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return ``doc_id, text_key, n_words, n_hit, items`` of every row of ``docs``.

    ``n_hit`` counts the words inside any passage that is a window of an item,
    ``items`` lists the ids of these items, sorted as strings.
    """
    items = _benchmark_items(benchmark, window)
    short = [int(r[0]) for r in items.where(F.col("n_words") < window).select("n_words").distinct().collect()]  # below window
    known = KeyFilter(items.select(F.explode("prints")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in row_slices(whole, "text")):
            words = hash_words(batch["text"], ALPHANUMERIC)
            found, owner = [], []
            for prints in [fingerprints(words, window), *(shingle_hashes(words, n) for n in short)]:
                kept = known.may_have(prints.hashes)
                found.append(prints.hashes[kept])
                owner.append(np.repeat(np.arange(len(words)), prints.counts)[kept])
            owner = np.concatenate(owner)
            order = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[order], np.arange(len(words) + 1))
            text = batch["text"].take(pa.array(np.arange(len(words)), mask=np.diff(bounds) == 0))
            columns = [batch["doc_id"], batch["text_key"], pa.array(words.counts), text, long_lists(np.concatenate(found)[order], bounds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_words", "text", "prints"])

    schema = "doc_id long, text_key long, n_words long, text string, prints array<long>"
    read_docs = saved(in_small_batches(docs).select("doc_id", text_key(F.col("text")).alias("text_key"), "text").mapInArrow(read, schema), "document-prints")
    suspects = read_docs.where("text is not null").dropDuplicates(["doc_id", "text_key"])
    by_print = items.select("item_id", "windows", F.explode("prints").alias("print")).dropDuplicates(["item_id", "windows", "print"])
    met = (
        suspects.select("doc_id", "text_key", F.explode(F.array_distinct("prints")).alias("print"))
        .join(by_print, "print")
        .groupBy(F.col("doc_id").alias("met_id"), F.col("text_key").alias("met_key"))
        .agg(F.collect_set(F.struct("item_id", "windows")).alias("met"))
    )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in row_slices(whole, "text")):
            hits, found = zip(*map(_extend_hits, _each_text(hash_words(batch["text"], ALPHANUMERIC)), batch["met"], [window] * len(batch)))
            columns = [batch["doc_id"], batch["text_key"], pa.array(hits, pa.int64()), pa.array(found, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_hit", "items"])

    hits = suspects.join(met, F.col("doc_id").eqNullSafe(F.col("met_id")) & (F.col("text_key") == F.col("met_key")))
    hits = hits.select("doc_id", "text_key", "text", "met")
    hits = saved(hits.mapInArrow(extend, "doc_id long, text_key long, n_hit long, items array<string>"), "contaminated").alias("h")
    rows = read_docs.select("doc_id", "text_key", "n_words").alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.text_key") == F.col("h.text_key"))
    return rows.join(hits, same, "left").select(
        "d.doc_id", "d.text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _each_text(words: Words) -> Iterator[Words]:
    for lo, hi in zip(words.bounds, words.bounds[1:]):
        yield Words(words.hashes[lo:hi], np.array([0, hi - lo]))


def _extend_hits(words: Words, met: pa.ListScalar, window: int) -> tuple[int, list[str]]:
    """Words of one text inside windows of the items it met, and which items have one there."""
    hit, found, own = np.zeros(len(words.hashes) + 1, np.int64), set(), {}
    n_words = len(words.hashes)
    for item in met.values.to_pylist():
        windows = np.array(item["windows"], np.int64).view(np.uint64)
        for n in ([window] if len(windows) > 1 else range(1, window + 1)):  # one window may be shorter
            if n <= n_words:
                if n not in own:
                    own[n] = shingle_hashes(words, n).hashes
                at = np.flatnonzero(np.isin(own[n], windows))
                if len(at):
                    found.add(item["item_id"])
                    np.add.at(hit, at, 1)
                    np.add.at(hit, at + n, -1)
    return int((np.cumsum(hit)[:-1] > 0).sum()), sorted(found - {None})
