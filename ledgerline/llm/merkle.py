"""A Merkle manifest of a dataset: one digest for all rows, and short proofs for each.

Every row has a digest. The rows of a group (a language, say) are the leaves of
a tree, in order; a node is the digest of its two children, or of its only one
at the end of a level. The groups' roots, in order of the groups, are the leaves
of one more tree, whose root stands for the dataset.

A row's proof names the siblings on its way to the root. Rows are proved
together, a block of neighbouring leaves in each task: the task works out which
nodes it needs beyond those that follow from its own leaves, all of these are
fetched in one join, and the nodes that several proofs share are computed once
(an octopus multiproof). So the shuffle carries a few nodes for each block, not
a path for each row.

Odd input: missing order keys come first, equal ones are told apart by their
digests, and repeated rows are leaves of their own. An empty table has no root
and no proofs. There should be few groups, as one task puts them in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved, unused

BLOCK_LEVELS = 10  # a block has 2 ** BLOCK_LEVELS neighbouring leaves
TOP = -1  # the tree over the groups' roots
_NODE = "tree long, level int, place long, digest string"
_NAMES, _TYPES = ["tree", "level", "place", "digest"], [pa.int64(), pa.int32(), pa.int64(), pa.string()]
_STEP = "array<struct<is_left: boolean, digest: string>>"


class Manifest(NamedTuple):
    """``leaves`` are the given rows with a struct column, named ``at``, that tells where they stand."""

    leaves: DataFrame
    at: str
    nodes: DataFrame
    groups: int


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of values that are written with their lengths, so no two rows are written alike."""
    def written(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)).cast("binary"), 256)


def node_digest(*children: str) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _depth(leaves: int) -> int:
    return max(0, leaves - 1).bit_length()


def build_manifest(rows: DataFrame, digest: str, group: str, order: str) -> Manifest:
    """Build the trees over ``rows``, whose column ``digest`` holds their digests."""
    at = unused(rows, "leaf")
    leaves, groups = _in_order(saved(rows, "manifest-rows"), digest, group, order, at)
    own = leaves.select(f"{at}.tree", F.lit(0).alias("level"), f"{at}.place", F.col(digest).alias("digest"), f"{at}.size")
    below = _nodes_above(own)
    n = groups.count()
    roots = below.union(own.drop("size")).groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))
    tops = saved(roots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"), "digest"), "group-roots")
    above = _nodes_above(tops.withColumn("size", F.lit(n).cast("long")))
    return Manifest(leaves, at, own.drop("size").union(below).union(tops).union(above), n)


def _in_order(rows: DataFrame, digest: str, group: str, order: str, at: str) -> tuple[DataFrame, DataFrame]:
    """Number the rows of each group, and the groups. No task sees a whole group."""
    keys = [F.col(c).asc_nulls_first() for c in (group, order, digest)]
    line, run = unused(rows, "_line"), F.shiftright(F.col(unused(rows, "_line")), 33)
    lined = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(line, F.monotonically_increasing_id()), "ordered-rows")
    runs = lined.groupBy(F.col(group).alias("_group"), run.alias("_run")).agg(F.min(line).alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    groups = runs.groupBy("_group").agg(F.sum("_n").alias("size"))
    groups = saved(groups.withColumn("tree", F.row_number().over(Window.orderBy(F.col("_group").asc_nulls_first())).cast("long") - 1), "groups")
    runs = runs.join(groups.withColumnRenamed("_group", "_same"), F.col("_group").eqNullSafe(F.col("_same")))
    placed = lined.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (run == F.col("_run")))
    place = F.struct("tree", (F.col("_before") + F.col(line) - F.col("_first")).alias("place"), "size").alias(at)
    return saved(placed.select(*rows.columns, place), "leaves"), groups.select("tree", "size")


def _nodes_above(leaves: DataFrame) -> DataFrame:
    """All inner nodes over ``leaves`` (``tree, level, place, digest, size``), some levels at a time."""

    def fold(block: pa.Table) -> pa.Table:
        order = np.argsort(block["place"].to_numpy())
        digests = block["digest"].take(pa.array(order)).to_pylist()
        tree, level, depth = block["tree"][0].as_py(), block["level"][0].as_py(), _depth(block["size"][0].as_py())
        place, out = int(block["place"].to_numpy()[order[0]]), []
        for level in range(level + 1, min(depth, level + BLOCK_LEVELS) + 1):
            digests = [node_digest(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
            place >>= 1
            out += [(tree, level, place + i, d) for i, d in enumerate(digests)]
        columns = zip(*out) if out else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, _TYPES)], names=_NAMES)

    largest = leaves.agg(F.max("size")).first()[0] or 0
    found, below = [], leaves
    for level in range(0, max(1, _depth(largest)), BLOCK_LEVELS):
        block = F.shiftright("place", BLOCK_LEVELS).alias("block")
        nodes = saved(below.groupBy("tree", block).applyInArrow(fold, _NODE), "nodes")
        found.append(nodes)
        sizes = leaves.select(F.col("tree").alias("of"), "size").distinct()
        below = nodes.where(F.col("level") == level + BLOCK_LEVELS).join(sizes, F.col("tree") == F.col("of")).drop("of")
    out = found[0]
    for nodes in found[1:]:
        out = out.union(nodes)
    return out


def missing_nodes(places: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each level, the nodes that the proofs of these leaves need and that don't follow from them."""
    places = np.unique(places)
    for level in range(_depth(size)):
        beside = places ^ 1
        yield level, np.setdiff1d(beside[beside < size], places)
        places, size = np.unique(places >> 1), (size + 1) // 2


def _climb(places: np.ndarray, known: dict[int, str], size: int, fetched: dict[tuple[int, int], str]) -> tuple[list, list, str]:
    """The siblings of all leaves, level by level, and the root."""
    is_left, siblings = [], []
    for level in range(_depth(size)):
        known |= {place: d for (at, place), d in fetched.items() if at == level}
        is_left.append(places & 1 == 1)
        siblings.append([known.get(p) for p in (places ^ 1).tolist()])
        places = places >> 1
        known = {p: node_digest(known[2 * p], known.get(2 * p + 1, "")) for p in set(places.tolist())}
    return is_left, siblings, known[0]


def prove_rows(manifest: Manifest, wanted: DataFrame, digest: str) -> tuple[DataFrame, str]:
    """Prove leaves of the manifest: any rows of ``manifest.leaves``, with their columns.

    Returns them with a struct column, whose name is returned too: ``steps`` from
    leaf to root (the sibling's digest, null for a node without one, and whether
    it stands to the left), the ``subroot`` of the row's group and the ``root``.
    """
    groups, at, out = manifest.groups, manifest.at, unused(wanted, "proof")
    block = [F.col(f"{at}.tree").alias("in_tree"), F.shiftright(f"{at}.place", BLOCK_LEVELS).alias("in_block")]

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        tree, found = key[0].as_py(), []
        for of, places, size in ((tree, rows["place"].to_numpy(), rows["size"][0].as_py()), (TOP, np.array([tree]), groups)):
            found += [(*[k.as_py() for k in key], of, level, int(p)) for level, beside in missing_nodes(places, size) for p in beside]
        types = [pa.int64(), pa.int64(), *_TYPES[:3]]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, types)], names=["in_tree", "in_block", *_NAMES[:3]])

    asked = wanted.select(*block, f"{at}.place", f"{at}.size").groupBy("in_tree", "in_block").applyInArrow(ask, "in_tree long, in_block long, tree long, level int, place long")
    fetched = saved(asked, "missing-nodes").join(manifest.nodes, ["tree", "level", "place"])

    def expand(rows: pa.Table, nodes: pa.Table) -> pa.Table:
        known: dict[int, dict[tuple[int, int], str]] = {}
        for n in nodes.to_pylist():
            known.setdefault(n["tree"], {})[n["level"], n["place"]] = n["digest"]
        where = rows[at].combine_chunks()
        tree, size, places = where.field("tree")[0].as_py(), where.field("size")[0].as_py(), where.field("place").to_numpy()
        left, siblings, subroot = _climb(places, dict(zip(places.tolist(), rows[digest].to_pylist())), size, known.get(tree, {}))
        top_left, top_siblings, root = _climb(np.array([tree]), {tree: subroot}, groups, known.get(TOP, {}))
        n = len(rows)
        left += [np.repeat(x, n) for x in top_left]
        siblings += [x * n for x in top_siblings]
        flat = [s for row in zip(*siblings) for s in row]
        steps = pa.StructArray.from_arrays([pa.array(np.array(left, bool).T.ravel()), pa.array(flat, pa.string())], ["is_left", "digest"])
        steps = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(left), pa.int32()), steps)
        proof = pa.StructArray.from_arrays([steps, pa.array([subroot] * n), pa.array([root] * n)], ["steps", "subroot", "root"])
        return rows.drop_columns(["in_tree", "in_block"]).append_column(out, proof)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema.fields)
    schema = f"{fields}, `{out}` struct<steps: {_STEP}, subroot: string, root: string>"
    rows = wanted.select("*", *block).groupBy("in_tree", "in_block")
    return rows.cogroup(fetched.groupBy("in_tree", "in_block")).applyInArrow(expand, schema), out


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest leads to over the steps of a proof."""
    def parent(below: Column, step: Column) -> Column:
        beside = F.coalesce(step["digest"], F.lit(""))
        return F.sha2(F.when(step["is_left"], F.concat(beside, below)).otherwise(F.concat(below, beside)).cast("binary"), 256)

    return F.aggregate(steps, leaf, parent)
