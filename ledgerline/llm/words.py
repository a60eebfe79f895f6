"""Word hashes of whole text columns, computed on Arrow buffers with numpy.

Comparing texts by their words needs a number per word, not the word itself.
``hash_words`` splits every text of an Arrow column and hashes each word to 64
bits without creating a Python object per text or word. Work proceeds in blocks
of about a megabyte, so memory does not depend on the length of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

BLOCK_BYTES = 1 << 18
_SPAN_BITS = 6
_SPAN = 1 << _SPAN_BITS  # byte positions of a word with random values of their own
_SPACE = [0x20, *range(0x09, 0x0E)]


class WordRule:
    """Which UTF-8 bytes belong to words; A-Z count as a-z."""

    def __init__(self, separators: list[int]):
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[separators] = False
        values = np.random.default_rng(20).integers(0, 1 << 64, size=(_SPAN, 256), dtype=np.uint64)
        values[:, ord("A") : ord("Z") + 1] = values[:, ord("a") : ord("z") + 1]
        values[:, ~self.is_word] = 0
        self.values = values.ravel()


#: Words are what stands between white space.
SPACED = WordRule(_SPACE)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = WordRule([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@dataclass
class Words:
    """``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``i`` in order."""

    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(texts: pa.Array, rule: WordRule) -> Words:
    """Hash the words of every text; a null text has none."""
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    n = len(texts)
    if n == 0 or texts.buffers()[2] is None:
        return Words(np.empty(0, np.uint64), np.zeros(n + 1, np.int64))
    ends = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    hashes, starts = [], []
    for lo, hi in _blocks(data, ends, rule):
        h, s = _hash_block(data[lo:hi], ends[np.searchsorted(ends, lo) : np.searchsorted(ends, hi)] - lo, rule)
        hashes.append(h)
        starts.append(s + lo)
    if not hashes:
        return Words(np.empty(0, np.uint64), np.zeros(n + 1, np.int64))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends))


def _blocks(data: np.ndarray, ends: np.ndarray, rule: WordRule):
    """Cut the texts' bytes where no word is cut, about every ``BLOCK_BYTES``."""
    lo, last = int(ends[0]), int(ends[-1])
    while lo < last:
        hi = min(lo + BLOCK_BYTES, last)
        while hi < last:  # move on to the end of a word that crosses the cut
            text_end = int(ends[np.searchsorted(ends, hi)])
            gaps = np.flatnonzero(~rule.is_word[data[hi : min(hi + BLOCK_BYTES, text_end)]])
            if len(gaps):
                hi += int(gaps[0])
                break
            if text_end - hi <= BLOCK_BYTES:
                hi = text_end
                break
            hi += BLOCK_BYTES
        yield lo, hi
        lo = hi


def _hash_block(block: np.ndarray, text_starts: np.ndarray, rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    in_word = rule.is_word[block]
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    begins[text_starts] = in_word[text_starts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    first, lengths = starts[0], np.diff(starts, append=len(block))
    place = np.arange(first, len(block), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    values = rule.values.take((place & (_SPAN - 1)) << 8 | block[first:])
    if lengths.max() > _SPAN:  # later spans of a long word reuse the values, times an odd number
        values *= (2 * (place >> _SPAN_BITS) + 1).astype(np.uint64)
    return mix(np.add.reduceat(values, starts - first)), starts


def shingle_hashes(words: Words, size: int) -> Words:
    """Hash every run of ``size`` words; a text with fewer words, but not none, is one run.

    The hash of a short run is the one it has among runs of its own length.
    """
    h, n, counts = words.hashes, len(words.hashes), words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    if n == 0:
        return Words(h, bounds)
    padded = np.concatenate([h, np.zeros(size - 1, np.uint64)])
    every = np.zeros(n, np.uint64)
    for k in range(size):
        every = every * np.uint64(0x9E3779B97F4A7C15) + padded[k : k + n]
    keep = np.repeat(words.bounds[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    out = every[keep]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:  # few words only: no run of another text reaches into these
        total = 0
        for x in h[words.bounds[i] : words.bounds[i + 1]].tolist():
            total = (total * 0x9E3779B97F4A7C15 + x) % 2**64
        out[bounds[i]] = total
    return Words(mix(out), bounds)


def row_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20):
    """Cut a batch into runs of rows whose texts (or lists of ids) hold about ``max_bytes`` together."""
    length = pa.compute.list_value_length if pa.types.is_list(batch[column].type) else pa.compute.binary_length
    sizes = length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)
    pa.default_memory_pool().release_unused()  # an executor's workers share its memory


def long_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of lists of longs; list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))
