"""Distributed competition rank agrees with a brute-force rank, whatever the partitioning."""

from __future__ import annotations

import random

import pytest

from ledgerline.operators.ranking import group_rank_desc


def brute(rows):
    out = {}
    for rid, g, v in rows:
        same = [x for _, gg, x in rows if gg == g]
        out[rid] = (1 + sum(1 for x in same if x > v), len(same))
    return out


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_rank_matches_brute_force(spark, parts):
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        # One hot group holding most rows, a null group, many ties.
        g = "hot" if i % 3 else rnd.choice(["a", "b", None])
        rows.append((i, g, rnd.randint(0, 40)))
    df = spark.createDataFrame(rows, "id int, g string, v int")
    got = {r.id: (r.rank, r.group_size) for r in group_rank_desc(df, ["g"], "v", partitions=parts).collect()}
    assert got == brute(rows)
