"""Token ids on disk, readable in order and by document key.

A store is a folder of shards and a ``manifest``. ``<shard>.ids`` holds nothing
but token ids, document after document in ascending ``doc_id``; all shards in a
row are the whole collection. Ids are little-endian unsigned integers of 16 bits
where the vocabulary allows, else of 32; the index tells which.
``<shard>.index`` is an ``npz`` archive with the documents' ids and offsets and
a minimal perfect hash of the different ids: it maps the n ids of a shard to
the numbers 0 to n - 1 in constant time and less than a byte per id. Stored
fingerprints turn away keys that the shard does not have.

The hash is built in levels. Ids that fall alone on a bit of a level set it;
the others go on to the next, smaller one. An id's number is the count of set
bits before its own.

A task that runs again writes shards of its own; the manifest names those of
the tasks that succeeded, so a lost executor leaves unused files at worst.

Odd input: documents without ``doc_id`` come first and can be read in order
only. Repeated ids are kept, and a key returns all its documents. An empty or
null text has only its end id.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import in_small_batches, text_key
from ledgerline.llm.word_tokens import word_tokens
from ledgerline.llm.words import mix, row_slices

_SHARD = "partition int, shard string, n_docs long, n_tokens long, first_id long, last_id long"
_DOCUMENT = "doc_id long, start long, ids binary"
_WORD = 64  # bits between two stored counts


class PerfectHash:
    """Numbers different 64-bit keys from 0 on without storing them."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            size = -(-2 * len(left) // _WORD) * _WORD
            at = cls._place(left, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        before = np.concatenate([[0], np.cumsum(bits.reshape(-1, _WORD).sum(axis=1))[:-1]]) if len(bits) else np.zeros(0)
        words = np.packbits(bits, bitorder="little").view("<u8")
        found = cls({"hash_sizes": np.array([len(x) for x in levels], np.int64), "hash_bits": words, "hash_before": before.astype(np.uint32)})
        prints = np.zeros(len(keys), np.uint32)
        prints[found.number(keys)] = cls._print(keys)
        found.arrays["hash_prints"] = prints
        return found

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) + np.uint64(level * 0x9E3779B9)) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def _print(keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for most keys that were not there when this was built."""
        out, start, open_ = np.full(len(keys), -1, np.int64), 0, np.arange(len(keys))
        for level, size in enumerate(self.arrays["hash_sizes"]):
            bit = start + self._place(keys[open_], level, int(size))
            word, place = self.arrays["hash_bits"][bit // _WORD], (bit % _WORD).astype(np.uint64)
            is_set = (word >> place) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << place) - np.uint64(1)))
            out[open_[is_set]] = (self.arrays["hash_before"][bit // _WORD] + below)[is_set]
            open_, start = open_[~is_set], start + int(size)
        if "hash_prints" in self.arrays and len(keys):
            known = (out >= 0) & (self.arrays["hash_prints"][out] == self._print(keys)) if len(self.arrays["hash_prints"]) else out >= 0
            out[~known] = -1
        return out


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text, add ``end_id`` to each and write the store to the new folder ``path``.

    ``path`` must be shared by all executors and every executor must find
    ``tokenizer_path``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        partition, shard = TaskContext.get().partitionId(), uuid.uuid4().hex
        end, ids, sizes = end_id.to_bytes(4, "little"), [], []
        tokens = word_tokens(tokenizer_path)
        width = 2 if max(tokens.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        parts = (part for whole in batches for part in row_slices(whole, "text"))
        if (first := next(parts, None)) is None:
            return
        store.create_dir(root)
        with store.open_output_stream(f"{root}/{shard}.ids") as out:
            for part in (p for some in ([first], parts) for p in some):
                encoded = [x + end for x in tokens.encode(part["text"].to_pylist())]
                out.write(np.frombuffer(b"".join(encoded), "<u4").astype(f"<u{width}").tobytes())
                ids.append(part["doc_id"])
                sizes += map(len, encoded)
        ids = pa.chunked_array(ids)
        named = ids.drop_null().to_numpy()
        keys, rows = np.unique(named, return_index=True)
        numbers = PerfectHash.of(keys)
        first_row = np.zeros(len(keys), np.int64)
        first_row[numbers.number(keys)] = rows + ids.null_count
        index = io.BytesIO()
        offsets = np.cumsum([0, *sizes]) // 4
        np.savez(index, width=width, doc_ids=named, unnamed=ids.null_count, offsets=offsets, first_row=first_row, **numbers.arrays)
        with store.open_output_stream(f"{root}/{shard}.index") as out:
            out.write(index.getvalue())
        row = [partition, shard, len(ids), offsets[-1], *((named[0], named[-1]) if len(named) else (None, None))]
        types = [pa.int32(), pa.string(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], [c.split()[0] for c in _SHARD.split(", ")])

    order = ["doc_id", text_key(F.col("text"))]
    shards = in_small_batches(docs).select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, _SHARD)
    rows, start = [], 0
    for row in sorted(shards.collect()):  # one row for each shard
        rows.append((*row, start))
        start += row["n_tokens"]
    docs.sparkSession.createDataFrame(rows, _SHARD + ", start long").coalesce(1).write.parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str, named: bool = True) -> DataFrame:
    """Return ``doc_id, start, ids`` of every document, read from the shards in order.

    ``start`` is the number of ids of all documents before it, ``ids`` holds its
    own as little-endian unsigned 32-bit integers. Without ``named`` only
    documents that have no ``doc_id`` are read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            index = _load_index(store, f"{root}/{shard['shard']}.index")
            unnamed = int(index["unnamed"])
            doc_ids = pa.concat_arrays([pa.nulls(unnamed, pa.int64()), pa.array(index["doc_ids"], pa.int64())])
            rows = np.arange(len(doc_ids) if named else unnamed)
            yield from _read_rows(store, f"{root}/{shard['shard']}.ids", index, shard["start"], rows, doc_ids[: len(rows)])

    manifest = spark.read.parquet(f"{path}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, _DOCUMENT)


def find_documents(wanted: DataFrame, path: str) -> DataFrame:
    """Return ``doc_id, start, ids`` like ``read_token_store``, for the keys in ``wanted`` (``doc_id``).

    Each key is looked up in the hash of the shards that may have it. Keys that
    the store doesn't have are left out; a repeated key counts once.
    """
    shards = sorted(wanted.sparkSession.read.parquet(f"{path}/manifest").where("first_id is not null").collect())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        first, last = (np.array([s[c] for s in shards], np.int64) for c in ("first_id", "last_id"))
        loaded, index = None, {}
        for keys in (batch["doc_id"].to_numpy() for batch in batches if len(batch)):
            for at in range(np.searchsorted(last, keys[0]), np.searchsorted(first, keys[-1], side="right")):
                if loaded != at:
                    loaded, index = at, _load_index(store, f"{root}/{shards[at]['shard']}.index")
                rows, found = _rows_of(index, keys[(keys >= first[at]) & (keys <= last[at])])
                yield from _read_rows(store, f"{root}/{shards[at]['shard']}.ids", index, shards[at]["start"], rows, pa.array(found))

    keys = wanted.select("doc_id").where("doc_id is not null").distinct()
    # Keys in order need few shards in each task, one after the other.
    return keys.repartitionByRange(max(1, len(shards)), "doc_id").sortWithinPartitions("doc_id").mapInArrow(find, _DOCUMENT)


def _rows_of(index: dict[str, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that the hash gives for ascending ``keys``, and the key of each."""
    numbers = PerfectHash({k: v for k, v in index.items() if k.startswith("hash_")}).number(keys)
    keys, doc_ids = keys[numbers >= 0], index["doc_ids"]
    rows = index["first_row"][numbers[numbers >= 0]] - int(index["unnamed"])
    same = doc_ids[rows] == keys
    keys, rows = keys[same], rows[same]
    ends = np.append(np.flatnonzero(np.diff(doc_ids)) + 1, len(doc_ids))
    repeats = ends[np.searchsorted(ends, rows, side="right")] - rows
    nth = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    return np.repeat(rows, repeats) + nth + int(index["unnamed"]), np.repeat(keys, repeats)


def _read_rows(
    store: fs.FileSystem, path: str, index: dict[str, np.ndarray], start: int, rows: np.ndarray, doc_ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    """The documents in these ascending rows of a shard; neighbours are read at once."""
    offsets, width = index["offsets"], int(index["width"])
    ends_at = np.append(np.flatnonzero(np.diff(rows) != 1) + 1, len(rows))
    with store.open_input_file(path) as ids:
        at = 0
        while at < len(rows):
            lo = int(rows[at])
            most = lo + int(ends_at[np.searchsorted(ends_at, at, side="right")]) - at
            hi = min(most, max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + (1 << 20), side="right")) - 1))
            data = np.frombuffer(ids.read_at(int(offsets[hi] - offsets[lo]) * width, int(offsets[lo]) * width), f"<u{width}").astype("<u4")
            ends = pa.array((offsets[lo : hi + 1] - offsets[lo]) * 4, pa.int32())
            payload = pa.Array.from_buffers(pa.binary(), hi - lo, [None, ends.buffers()[1], pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([doc_ids[at : at + hi - lo], pa.array(offsets[lo:hi] + start), payload], ["doc_id", "start", "ids"])
            at += hi - lo


def _load_index(store: fs.FileSystem, path: str) -> dict[str, np.ndarray]:
    with store.open_input_stream(path) as f, np.load(io.BytesIO(f.read())) as arrays:
        return dict(arrays)


class TokenStore:
    """Access to single documents of a store, outside Spark."""

    def __init__(self, path: str):
        self.store, self.root = fs.FileSystem.from_uri(path)
        self.shards = parquet.read_table(f"{self.root}/manifest", filesystem=self.store).to_pylist()
        self.indexes: dict[str, dict[str, np.ndarray]] = {}

    def get(self, doc_id: int) -> list[np.ndarray]:
        """The token ids of each document with this id, in the order of the store."""
        found = []
        for shard in self.shards:
            if shard["first_id"] is not None and shard["first_id"] <= doc_id <= shard["last_id"]:
                found += self._of_shard(shard["shard"], doc_id)
        return found

    def _of_shard(self, shard: str, doc_id: int) -> list[np.ndarray]:
        if shard not in self.indexes:
            self.indexes[shard] = _load_index(self.store, f"{self.root}/{shard}.index")
        index = self.indexes[shard]
        number = int(PerfectHash({k: v for k, v in index.items() if k.startswith("hash_")}).number(np.array([doc_id]))[0])
        if number < 0:
            return []
        width = int(index["width"])
        row, unnamed, found = int(index["first_row"][number]), int(index["unnamed"]), []
        with self.store.open_input_file(f"{self.root}/{shard}.ids") as ids:
            while row - unnamed < len(index["doc_ids"]) and index["doc_ids"][row - unnamed] == doc_id:
                lo, hi = (int(x) * width for x in index["offsets"][row : row + 2])
                found.append(np.frombuffer(ids.read_at(hi - lo, lo), f"<u{width}"))
                row += 1
        return found
