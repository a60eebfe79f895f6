"""A small filter that spares a join most rows without a partner.

A hash is looked up at two places in a bitmap of the other side's hashes. The
bitmap never loses a partner; the fuller it is, the more rows without one it
lets through. So it has 8 to 16 bits for each hash and lets through one row in
twenty at most. It is sent to every executor and ends at 128 MB: beyond 10^8
hashes more rows pass, and the join has more to do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 1 << 25, 1 << 30


class KeyFilter:
    """Bits of the hashes in the only column of ``hashes``, a stored table."""

    def __init__(self, hashes: DataFrame):
        self.size = min(max(LEAST_BITS, 1 << (8 * hashes.count() - 1).bit_length()), MOST_BITS)
        places = F.array("hash", F.shiftrightunsigned("hash", 32))
        bit = hashes.toDF("hash").select(F.explode(places).alias("h")).select(F.pmod("h", F.lit(self.size)).cast("int").alias("bit"))
        words = bit.groupBy(F.expr("bit div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits"))
        found = words.toPandas()  # size / 64 rows at most
        packed = np.zeros(self.size // 64, "<i8")
        packed[found["word"]] = found["bits"]
        self.bits = hashes.sparkSession.sparkContext.broadcast(packed.view(np.uint8))

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each unsigned hash may be among those of the other side."""
        return self._is_set(hashes) & self._is_set(hashes >> np.uint64(32))

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        bit = (hashes & np.uint64(self.size - 1)).astype(np.int64)
        return self.bits.value[bit >> 3] >> (bit & 7) & 1 == 1

    def partners(self, hashes: Column) -> Column:
        """An array column of hashes without those that have no partner for certain."""

        @F.arrow_udf("array<long>")
        def keep(lists: pa.Array) -> pa.Array:
            offsets = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))])
            values = lists.flatten().to_numpy(zero_copy_only=False)
            kept = self.may_have(values.view(np.uint64))
            return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)])[offsets], pa.int32()), pa.array(values[kept]))

        return keep(hashes)
