"""Ranked word search: the documents that match each query best, exactly.

**Index.** Documents are indexed where they lie, in shards of about a million
words. For each word a shard has a list of its documents, in ascending
``doc_id``, cut into blocks. A block is compressed by itself; beside it stand its
last document, its highest word count and its shortest document, from which
follows how much it can add to a score at most.

**Search** (Block-Max MaxScore). A shard's lists for a query are taken in order of
what they can add. As soon as the rest together can't lift a document into the
best ones, only documents met so far are candidates; those rest lists are not
essential. In them, a block is decompressed only if a candidate in it could still
get among the best with the block's highest value. The best of all shards are
merged.

A word that stands in ``df`` of all ``N`` documents, ``tf`` times in one with ``n``
words, adds ``w * (10**9 * tf // (1000 * tf + 8 * m))`` to its score, where
``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m`` is 10, plus 90 times
``n`` as a share of the average length. Scores are integers, so they don't
depend on the order of addition. Words are known by 64-bit hashes.

Odd input: documents without words, or with a null text, are not counted and not
found. Repeated documents are found repeatedly; those without ``doc_id`` come
last among equals. Queries of the same id, or without one, are one query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import in_small_batches, saved
from ledgerline.llm.words import ALPHANUMERIC, hash_words, row_slices

SHARD_WORDS = 1 << 20
BLOCK = 64  # documents
QUERIES_AT_ONCE = 1000  # in one task
_BOUND = np.dtype([("last", "<i4"), ("count", "<i4"), ("shortest", "<i4"), ("end", "<i4")])
#: A row for each list (``term``), and one for each shard with its documents.
INDEX = "shard long, term long, docs int, bounds binary, postings binary, doc_ids array<long>, lengths array<int>"


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write integers in 7 bits a byte, the last byte of each below 128. Returns the bytes and where each ends."""
    values = values.astype(np.uint64)
    sizes = 1 + sum((values >= np.uint64(1 << 7 * k)).astype(np.int64) for k in range(1, 5))
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(5):
        has = sizes > k
        more = np.where(sizes[has] > k + 1, 128, 0)
        out[(ends - sizes)[has] + k] = (values[has] >> np.uint64(7 * k) & np.uint64(127)).astype(np.uint8) | more.astype(np.uint8)
    return out, ends


def unpack(data: np.ndarray) -> np.ndarray:
    last = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], last[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, last - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _shard(number: int, ids: pa.Array, words: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The lists of some documents: ``counts[i]`` of the ``words`` belong to the one with ``ids[i]``."""
    order = pa.compute.array_sort_indices(ids, null_placement="at_end").to_numpy()
    rank = np.empty(len(ids), np.int32)
    rank[order] = np.arange(len(ids))
    doc = np.repeat(rank, counts)
    by = np.lexsort((doc, words))
    words, doc = words[by], doc[by]
    new_word = np.append(True, words[1:] != words[:-1])
    at = np.flatnonzero(new_word | np.append(True, doc[1:] != doc[:-1]))  # a posting for each word and document
    doc, count = doc[at], np.diff(at, append=len(words))
    lists = np.flatnonzero(new_word[at])
    sizes = np.diff(lists, append=len(at))
    within = np.arange(len(at)) - np.repeat(lists, sizes)
    blocks = np.flatnonzero(within % BLOCK == 0)
    gap = np.diff(doc, prepend=0)
    gap[blocks] = doc[blocks]
    data, ends = pack(np.stack([gap, count], axis=1).ravel())
    ends, lengths = ends[1::2], counts[order].astype(np.int32)
    bounds = np.zeros(len(blocks), _BOUND)
    last = np.append(blocks[1:], len(at)) - 1
    of = np.searchsorted(lists, blocks, side="right") - 1
    before = np.append(0, ends)[lists]
    bounds["last"], bounds["end"] = doc[last], ends[last] - before[of]
    bounds["count"], bounds["shortest"] = np.maximum.reduceat(count, blocks), np.minimum.reduceat(lengths[doc], blocks)
    block_ends = np.searchsorted(blocks, np.append(lists[1:], len(at))) * _BOUND.itemsize
    n, names = len(lists), [c.split()[0] for c in INDEX.split(", ")]
    empty = [pa.nulls(n, pa.list_(t)) for t in (pa.int64(), pa.int32())]
    columns = [pa.array(np.full(n, number)), pa.array(words[at[lists]].view(np.int64)), pa.array(sizes.astype(np.int32))]
    yield pa.RecordBatch.from_arrays([*columns, _binary(bounds.view(np.uint8), block_ends), _binary(data, ends[lists + sizes - 1]), *empty], names)
    own = [pa.array([number]), pa.nulls(1, pa.int64()), pa.array([len(ids)], pa.int32()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary())]
    own += [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), x) for x in (ids.take(pa.array(order)), pa.array(lengths))]
    yield pa.RecordBatch.from_arrays(own, names)


def build_search_index(docs: DataFrame) -> DataFrame:
    """Index ``docs`` (``doc_id, text``). Write the result to search it more than once."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, words, counts = TaskContext.get().partitionId() << 32, [], [], []
        for part in (part for whole in batches for part in row_slices(whole, "text")):
            found = hash_words(part["text"], ALPHANUMERIC)
            ids.append(part["doc_id"].filter(pa.array(found.counts > 0)))
            words.append(found.hashes)
            counts.append(found.counts[found.counts > 0])
            if sum(map(len, words)) >= SHARD_WORDS:
                yield from _shard(number, pa.concat_arrays(ids), np.concatenate(words), np.concatenate(counts))
                number, ids, words, counts = number + 1, [], [], []
        if sum(map(len, words)):
            yield from _shard(number, pa.concat_arrays(ids), np.concatenate(words), np.concatenate(counts))

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


class Scale:
    """How much a posting adds to a score, before its word's weight."""

    def __init__(self, documents: int, words: int):
        self.documents, self.words = documents, words

    def value(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        count = count.astype(np.int64)
        m = 10 + 90 * length.astype(np.int64) * self.documents // self.words
        return 10**9 * count // (1000 * count + 8 * m)


class PostingList:
    """One word's documents in a shard. ``decompressed`` counts the blocks that had to be read."""

    def __init__(self, weight: int, bounds: bytes, postings: bytes, lengths: np.ndarray, scale: Scale):
        self.weight, self.lengths, self.scale = weight, lengths, scale
        self.bounds, self.data = np.frombuffer(bounds, _BOUND), np.frombuffer(postings, np.uint8)
        self.most = weight * scale.value(self.bounds["count"], self.bounds["shortest"])
        self.bound, self.decompressed = int(self.most.max()), 0
        self.whole: tuple[np.ndarray, np.ndarray] | None = None

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The documents of some blocks (all if not given), and what each gets."""
        if self.whole is None:
            ends, every = self.bounds["end"], np.arange(len(self.bounds))
            chosen = every if blocks is None else blocks
            self.decompressed += len(chosen)
            starts = np.append(0, ends[:-1])
            data = self.data if len(chosen) == len(every) else np.concatenate([self.data[starts[b] : ends[b]] for b in chosen])
            values = unpack(data).reshape(-1, 2)
            sizes = np.full(len(chosen), BLOCK)
            sizes[-1] = len(values) - BLOCK * (len(chosen) - 1)  # only a list's last block can be shorter
            docs = np.cumsum(values[:, 0])
            first = np.cumsum(sizes) - sizes
            docs -= np.repeat(docs[first] - values[first, 0], sizes)
            found = docs, self.weight * self.scale.value(values[:, 1], self.lengths[docs])
            if len(chosen) < len(every):
                return found
            self.whole = found
        return self.whole


def best_documents(lists: list[PostingList], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a shard's ``k`` best documents for the words of ``lists``, best first, and their scores."""
    lists = sorted(lists, key=lambda x: -x.bound)
    rest = np.append(np.cumsum([x.bound for x in lists[::-1]])[::-1], 0)  # what the lists from here on can add
    scores, needed, at = np.zeros(documents, np.int64), 1, 0
    kth = lambda values: max(1, int(np.partition(values, -k)[-k])) if len(values) >= k else 1
    while at < len(lists) and rest[at] >= needed:  # essential lists
        docs, values = lists[at].read()
        scores[docs] += values
        needed, at = kth(scores), at + 1
    candidates = np.flatnonzero(scores)
    for i in range(at, len(lists)):
        candidates = candidates[scores[candidates] + rest[i] >= needed]
        block = np.searchsorted(lists[i].bounds["last"], candidates)
        inside = block < len(lists[i].most)
        most = np.where(inside, lists[i].most[np.minimum(block, len(lists[i].most) - 1)], 0)
        hopeful = scores[candidates] + most + rest[i + 1] >= needed
        candidates, block = candidates[hopeful], block[hopeful & inside]
        if len(block):
            docs, values = lists[i].read(np.unique(block))
            scores[docs] += values
            needed = max(needed, kth(scores[candidates]))
    order = np.lexsort((candidates, -scores[candidates]))[:k]
    return candidates[order], scores[candidates[order]]


def search(index: DataFrame, queries: DataFrame, query_id: str, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each text in ``queries``: ``query_id`` (by its own name), ``rank, doc_id, score``."""
    id_type = queries.schema[query_id].dataType.simpleString()

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = hash_words(batch["text"], ALPHANUMERIC)
            owner = batch["id"].take(pa.array(np.repeat(np.arange(len(found)), found.counts)))
            yield pa.RecordBatch.from_arrays([owner, pa.array(found.hashes.view(np.int64))], ["id", "term"])

    asked = saved(queries.select(F.col(query_id).alias("id"), "text").mapInArrow(words, f"id {id_type}, term long").distinct(), "query-words")
    parts = 1 + asked.select("id").distinct().count() // QUERIES_AT_ONCE
    shards, lists = index.where("term is null"), index.where("term is not null").select("shard", "term", "docs", "bounds", "postings")
    totals = shards.agg(F.sum("docs"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    documents, total = totals[0] or 0, totals[1] or 1
    known = lists.select("term", "docs").join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("docs").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1))).cast("long")
    known = known.select("term", weight.alias("weight")).where("weight > 0")
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
    by_word = asked.groupBy("term", part).agg(F.collect_list(F.struct("id")).alias("asking")).join(known, "term")
    wanted = lists.join(saved(by_word, "weighed-words"), "term").select("shard", "part", "weight", "asking", "bounds", "postings")
    shards = shards.select(F.col("shard").alias("of"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("for"), "doc_ids", "lengths")

    def best(shard: pa.Table, found: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(found):
            doc_ids, scale = shard["doc_ids"].combine_chunks().flatten(), Scale(documents, total)
            lengths = shard["lengths"].combine_chunks().flatten().to_numpy()
            of: dict[object, list[PostingList]] = {}
            for row in found.select(["weight", "bounds", "postings", "asking"]).to_pylist():
                one = PostingList(row["weight"], row["bounds"], row["postings"], lengths, scale)
                for query in row["asking"]:
                    of.setdefault(query["id"], []).append(one)
            for query, its in of.items():
                docs, scores = best_documents(its, len(lengths), k)
                out += zip([query] * len(docs), doc_ids.take(pa.array(docs)).to_pylist(), scores.tolist())
        columns = zip(*out) if out else [[]] * 3
        types = [found.schema.field("asking").type.value_type.field("id").type, pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["id", "doc_id", "score"])

    heaps = shards.groupBy("of", "for").cogroup(wanted.groupBy("shard", "part")).applyInArrow(best, f"id {id_type}, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return heaps.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("id").alias(query_id), "rank", "doc_id", "score")
