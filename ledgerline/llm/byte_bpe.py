"""Byte-level BPE: texts to token ids and back, for vocabularies given as ranks.

A text is split by the vocabulary's pattern and each match is merged on its own:
of all neighbouring tokens whose joined bytes are in the vocabulary, the pair of
the lowest rank is joined, the leftmost first, until none is left. Matches of
similar length form padded numpy matrices; in each round every row joins its one
pair and closes the gap, and finished rows leave the matrix.

Odd input: a null or empty text has no tokens, and no tokens decode to no
bytes. Decoding returns bytes, since ids need not end where characters do. Very
long matches, such as a text without spaces, are merged one by one with a heap.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from ledgerline.llm.memo import PieceMemo
from ledgerline.llm.tables import in_small_batches
from ledgerline.llm.words import row_slices

WIDTHS = [4, 8, 12, 16, 24, 32, 64, 128, 256]
MATRIX = 1 << 18  # tokens in a matrix at most
_NONE = np.iinfo(np.int32).max
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A match never reaches from other characters into white space after them, nor from letters into ASCII punctuation.
_PIECES = re.compile(f"[{_SPACES}]*+(?:[A-Za-z]++(?=[!,.:;?])|[^{_SPACES}]++)|[{_SPACES}]++").findall


class PairTable:
    """Rank of the token that two tokens make, by open addressing in numpy arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        keys = np.fromiter(found, np.int64, len(found))
        values = np.fromiter(found.values(), np.int32, len(found))
        self.bits = max(4, int(4 * len(found)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, _NONE, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            placed = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, values, slots = keys[rest], values[rest], self._next(slots[rest])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self.bits) - 1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs, the largest number where there is none; token -1 pairs with none."""
        keys = left.astype(np.int64) << 32 | right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        out = np.full(keys.shape, _NONE, np.int32)
        here = self.keys[slots]
        np.copyto(out, self.values[slots], where=here == keys)
        open_ = np.flatnonzero((here != keys) & (here != -1))
        while len(open_):
            slots.flat[open_] = self._next(slots.flat[open_])
            here, wanted = self.keys[slots.flat[open_]], keys.flat[open_]
            out.flat[open_[here == wanted]] = self.values[slots.flat[open_[here == wanted]]]
            open_ = open_[(here != wanted) & (here != -1)]
        return out


class ByteBpe:
    """Encoder and decoder of one vocabulary file: a base64 token and its rank per line."""

    def __init__(self, ranks_path: str, pattern: str):
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.matches = regex.compile(pattern).findall
        self.memo = PieceMemo(self._split, self._encode_pieces)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return self.memo.encode_texts(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _split(self, texts: list[str]) -> pa.LargeListArray:
        pieces = [_PIECES(t) for t in texts]
        return pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, pieces)]), pa.array(chain.from_iterable(pieces), pa.large_string()))

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        matches = [self.matches(p) for p in pieces]
        different = list(set().union(*matches))
        ids = dict(zip(different, self.merge([m.encode() for m in different])))
        return [b"".join(map(ids.__getitem__, m)) for m in matches]

    def merge(self, matches: list[bytes]) -> list[bytes]:
        """Token ids of each match, as little-endian 32-bit integers."""
        out = [b""] * len(matches)
        lengths = np.fromiter(map(len, matches), np.int64, len(matches))
        bucket = np.searchsorted(WIDTHS, lengths)
        for k, width in enumerate(WIDTHS):
            rows = np.flatnonzero(bucket == k)
            for chunk in np.split(rows, range(MATRIX // width, len(rows), MATRIX // width)):
                if len(chunk):
                    for row, ids in zip(chunk, self._merge_rows([matches[r] for r in chunk], lengths[chunk], width)):
                        out[row] = ids
        for row in np.flatnonzero(bucket == len(WIDTHS)):
            out[row] = self._merge_long(matches[row])
        return out

    def _merge_rows(self, matches: list[bytes], lengths: np.ndarray, width: int) -> list[bytes]:
        padded = np.frombuffer(b"".join(m.ljust(width, b"\0") for m in matches), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < lengths[:, None], self.byte_ids[padded], -1)
        rank = self.pairs.rank(ids[:, :-1], ids[:, 1:])
        result = np.full(ids.shape, -1, np.int32)
        rows = np.arange(len(ids))
        while len(rows):
            at = rank.argmin(axis=1)
            least = rank[np.arange(len(at)), at]
            live = least != _NONE
            if not live.all():
                result[rows[~live], : ids.shape[1]] = ids[~live]
                rows, ids, rank, at, least = rows[live], ids[live], rank[live], at[live], least[live]
            if not len(rows) or ids.shape[1] == 2:
                result[rows, 0] = least
                break
            each = np.arange(len(rows))
            ids[each, at] = least
            ids = _without(ids, at + 1)
            rank = _without(rank, np.minimum(at + 1, rank.shape[1] - 1))
            for place in (at - 1, at):
                ok = (place >= 0) & (place < rank.shape[1])
                r, p = each[ok], place[ok]
                rank[r, p] = self.pairs.rank(ids[r, p], ids[r, p + 1])
        counts = (result >= 0).sum(axis=1)
        flat = result[result >= 0].astype("<i4").tobytes()
        ends = np.cumsum(counts) * 4
        return [flat[lo:hi] for lo, hi in zip(ends - counts * 4, ends)]

    def _merge_long(self, match: bytes) -> bytes:
        ids = self.byte_ids[np.frombuffer(match, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        first = self.pairs.rank(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, at, ids[at], ids[at + 1]) for at, rank in enumerate(first) if rank != _NONE]
        heapq.heapify(heap)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            end = after[at]
            if ids[at] != left or end >= len(ids) or ids[end] != right:
                continue  # one of the two has been joined since
            ids[at], ids[end], after[at] = rank, None, after[end]
            if after[end] < len(ids):
                before[after[end]] = at
            for a in (before[at], at):
                if a >= 0 and after[a] < len(ids):
                    pair = ids[a], ids[after[a]]
                    new = int(self.pairs.rank(np.array(pair[:1]), np.array(pair[1:]))[0])
                    if new != _NONE:
                        heapq.heappush(heap, (new, a, *pair))
        return np.array([x for x in ids if x is not None], "<i4").tobytes()


def _without(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each row without its element ``at``."""
    column = np.arange(rows.shape[1] - 1)
    return np.take_along_axis(rows, column + (column >= at[:, None]), axis=1)


@lru_cache(maxsize=2)
def _bpe(ranks_path: str, pattern: str) -> ByteBpe:
    return ByteBpe(ranks_path, pattern)  # once per worker process


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str) -> DataFrame:
    """``docs`` with the token ids of ``text``, ``array<int>``, as ``ids`` in its place.

    Every executor must find ``ranks_path``. A column ``ids`` of ``docs`` is replaced.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in row_slices(batch, "text", 1 << 20)):
            ids = _bpe(ranks_path, pattern).encode(part["text"].to_pylist())
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([*(part[c] for c in others), lists], [*others, "ids"])

    others = [c for c in docs.columns if c not in ("text", "ids")]
    schema = docs.select(*others).schema.add("ids", ArrayType(IntegerType()))
    return in_small_batches(docs).select(*others, "text").mapInArrow(encode, schema)


def decode_ids(docs: DataFrame, ranks_path: str, pattern: str) -> DataFrame:
    """``docs`` with the bytes that ``ids`` stand for as an added or replaced column ``bytes``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in row_slices(batch, "ids")):
            bpe = _bpe(ranks_path, pattern)
            texts = [bpe.decode(x.values.to_numpy()) if x.is_valid else b"" for x in part["ids"]]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in others), pa.array(texts, pa.binary())], [*others, "bytes"])

    others = [c for c in docs.columns if c != "bytes"]
    return docs.select(*others).mapInArrow(decode, docs.select(*others).schema.add("bytes", "binary"))
