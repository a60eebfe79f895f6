from __future__ import annotations

import random

from ledgerline.llm.graph import connected_components


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(70, x) for x in range(10, 90, 7)]
    edges = [*chain, *star, (5, 5), (1000, 999), (999, 1000), *[(2000 + rng.randrange(40), 2000 + rng.randrange(40)) for _ in range(30)]]
    rng.shuffle(edges)
    least = {x: x for e in edges for x in e}
    for _ in edges:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    linked = {x for a, b in edges if a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((x, least[x]) for x in linked)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
