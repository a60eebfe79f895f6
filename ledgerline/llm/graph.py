"""Connected components of a graph that is spread over the cluster.

Alternates two contractions until only stars are left: every node hands its larger
neighbours to its smallest one, then its smaller neighbours likewise. The centre
of a star is the smallest node of its component. Each step joins and groups
edges only, and is written out, so no component has to fit in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` of every node in ``edges`` (``a``, ``b``, both long).

    ``component`` is the smallest node that can be reached.
    """
    big, small = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    stars = saved(edges.where("a != b").select(big, small).distinct(), "stars")
    while _has_chains(stars):
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = saved(large, "stars")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        rest = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = saved(rest.union(least).distinct(), "stars")
    return stars.union(stars.select("v", "v")).distinct().toDF("node", "component")


def _has_chains(stars: DataFrame) -> bool:
    """Whether a node has several smaller neighbours, or both smaller and larger ones."""
    ends = stars.select(F.col("u").alias("node"), F.lit(1).alias("below")).union(stars.select("v", F.lit(0)).distinct())
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.count("*").alias("ends"))
    return not nodes.where("below > 0 and ends > 1").isEmpty()
