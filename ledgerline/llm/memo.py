"""Encoding texts piece by piece, remembering what each piece became.

Most words of a collection are repeats, but about half of the different ones
occur once. A worker process keeps the token ids of the pieces it has met, over
all batches and tasks it runs. When the memory is full, pieces that are met again
stay and the others are forgotten.

Pieces of a batch are numbered as an Arrow dictionary, so only its different
pieces are looked up; the ids of all others are copied by numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa


class PieceMemo:
    """``split`` cuts each text into a list of pieces; ``encode`` turns new pieces into little-endian 32-bit ids."""

    def __init__(self, split: Callable[[list[str]], pa.LargeListArray], encode: Callable[[list[str]], Iterable[bytes]], limit: int = 200_000):
        self.split, self.encode, self.limit = split, encode, limit
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of every text; a null text has none."""
        pieces = self.split([t or "" for t in texts])
        numbered = pieces.values.dictionary_encode()
        ids = self._ids_of(numbered.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4
        sizes = np.diff(ends, prepend=0)
        piece = numbered.indices.to_numpy()
        size = sizes[piece]
        after = np.concatenate([[0], np.cumsum(size)])
        # Token k of the batch stands as far behind its piece's first as in the piece's own ids.
        at = np.repeat((ends - sizes)[piece] - after[:-1], size) + np.arange(after[-1])
        joined = np.frombuffer(b"".join(ids), "<i4")[at].tobytes()
        bounds = (after[pieces.offsets.to_numpy()] * 4).tolist()
        return [joined[lo:hi] for lo, hi in zip(bounds, bounds[1:])]

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """The token ids of different pieces."""
        ids = list(map(self.known.get, pieces))
        new = []
        for at in [at for at, found in enumerate(ids) if found is None]:
            ids[at] = self.older.get(pieces[at])
            if ids[at] is None:
                new.append(at)
            else:
                self.known[pieces[at]] = ids[at]
        for at, found in zip(new, self.encode([pieces[at] for at in new])):
            ids[at] = self.known[pieces[at]] = found
        if len(self.known) > self.limit:
            self.known, self.older = {}, self.known
        return ids
