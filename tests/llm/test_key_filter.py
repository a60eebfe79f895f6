"""The filter ahead of joins, with more hashes than its smallest bitmap has room for."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.key_filter import KeyFilter
from ledgerline.llm.tables import saved


def test_many_hashes_do_not_fill_the_filter(spark):
    hashes = saved(spark.range(10_000_000).select(F.xxhash64("id").alias("hash")), "hashes")
    known = KeyFilter(hashes)
    own = np.array([r.hash for r in hashes.limit(10_000).collect()]).view(np.uint64)
    assert known.may_have(own).all()
    others = np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)
    assert known.may_have(others).mean() < 0.06
