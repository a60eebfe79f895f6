"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Finds every pair of documents whose sets of n-grams overlap enough, without a
sample and without a cap, by cutting one global order of all n-grams into
fragments (vertical partitioning).

1. The global order is that of the n-grams' hashes. How many n-grams two linked
   documents of at most a given size can differ in is known; the order is cut
   into half as many fragments again, so a linked pair has equal ones. Each set
   is entered by one fragment more than it can differ in, those first that no
   other set has: linked pairs still have an equal one among them, while unrelated
   documents with a common passage don't meet. Equal fragments join by their hash.
   Sizes are handled in levels, and a set is entered in each level where it may
   have a partner.
2. Documents that share fragments, directly or by way of others, form a
   cluster. A cluster is cut into blocks; every two blocks meet in one task,
   which counts the overlaps fragment after fragment, sums them per pair and
   returns only as many links as hold its documents together.
3. Linked sets are joined to components.

Copies share one set and are never expanded to pairs. A set is known by a
64-bit hash; among 10^9 different sets two agree with a probability of 3 %.

Odd input: documents without words, or with a null text, have an empty set and
link with nothing, not even each other. Fewer words than ``size`` make one
n-gram. Repeated rows are copies. A null ``doc_id`` can be in a component, but
never names it unless all its members lack an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.graph import connected_components
from ledgerline.llm.key_filter import KeyFilter
from ledgerline.llm.tables import in_small_batches, saved, text_key, with_document_facts
from ledgerline.llm.words import SPACED, Words, hash_words, long_lists, mix, row_slices, shingle_hashes

BLOCK_NGRAMS, BLOCK_SETS = 1 << 21, 1 << 10  # in a block of documents; two are compared at once
FRAGMENT_NGRAMS = 1 << 18  # n-grams of two blocks in a fragment, about
MATRIX_COLUMNS = 2048  # different n-grams counted at a time
_SETS = "doc_id long, text_key long, n_shingles long, set_id long, level int, here array<long>, above array<long>"


class Levels:
    """Size levels of sets, and how many fragments each needs for ``percent`` similarity."""

    def __init__(self, percent: int):
        self.percent = percent
        starts = [1]
        while starts[-1] < 1 << 40:
            starts.append(starts[-1] + max(1, starts[-1] // 2))
        self.starts = np.array(starts)

    def of(self, size: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, size, side="right") - 1

    def largest(self, level: np.ndarray) -> np.ndarray:
        return self.starts[level + 1] - 1

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The most n-grams that stand in one only of two linked sets of these sizes."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def fragments(self, level: np.ndarray) -> np.ndarray:
        most = self.differences(self.largest(level), self.largest(level))
        return np.where(most > 0, most + 2 + most // 2, 0)


def distinct_ngrams(words: Words, size: int) -> Words:
    """The sorted different n-grams of every text."""
    grams = shingle_hashes(words, size)
    h, bounds = grams.hashes, grams.bounds
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        h[lo:hi].sort()
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    new[bounds[:-1][bounds[:-1] < len(h)]] = True
    return Words(h[new], np.concatenate([[0], np.cumsum(new)])[bounds])


def fragment_hashes(sets: Words, level: np.ndarray, levels: Levels, shared: KeyFilter | None = None) -> Words:
    """The hashes of each set's fragments on its given level.

    A pair is found if one of its sets fills more fragments than the pair can
    differ in. The few sets that don't also enter their n-grams one by one.

    With ``shared``, the fragments that several sets may have, only some of these
    are returned. All sets put their fragments in one order, the others first. Up
    to the first one that a linked pair has in common, each set has no more than
    the pair can differ in. So one more than that are enough.
    """
    sizes, h = sets.counts, sets.hashes
    count = levels.fragments(level)
    owner = np.repeat(np.arange(len(sets)), np.where(count > 0, sizes, 0))
    h = h[np.repeat(count > 0, sizes)]
    if not len(h):
        return Words(h, np.zeros(len(sets) + 1, np.int64))
    fragment = ((h >> np.uint64(32)) * count[owner].astype(np.uint64)) >> np.uint64(32)
    first = np.ones(len(h), bool)
    first[1:] = (fragment[1:] != fragment[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(first)
    tag = level.astype(np.uint64) << np.uint64(40)
    out, of = mix(np.add.reduceat(h, at) + fragment[at] + tag[owner[at]]), owner[at]
    partner = np.minimum(levels.largest(level), sizes * 100 // levels.percent)
    most = levels.differences(sizes, partner)
    weak = np.bincount(of, minlength=len(sets)) <= most
    if weak[owner].any():
        single = weak[owner]
        out = np.concatenate([out, mix(h[single] ^ ~tag[owner[single]])])
        of = np.concatenate([of, owner[single]])
        order = np.argsort(of, kind="stable")
        out, of = out[order], of[order]
    if shared is not None:
        others = shared.may_have(out)
        order = np.lexsort((out, others, of))
        out, of, others = out[order], of[order], others[order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        kept = others & (weak[of] | (place <= most[of]))
        out, of = out[kept], of[kept]
    return Words(out, np.searchsorted(of, np.arange(len(sets) + 1)))


def set_ids(sets: Words) -> np.ndarray:
    """A hash of every set; 0 for the empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets.hashes + np.uint64(1)))])
    return np.where(sets.counts > 0, mix(sums[sets.bounds[1:]] - sums[sets.bounds[:-1]] + sets.counts.astype(np.uint64)), 0)


def ngram_sets(docs: DataFrame, size: int, percent: int, fragments: bool = False, shared: KeyFilter | None = None) -> DataFrame:
    """Each document's set by its hash and size; with ``fragments`` also the hashes of those, here and on the next level."""
    levels = Levels(percent)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in row_slices(whole, "text")):
            sets = distinct_ngrams(hash_words(batch["text"], SPACED), size)
            n = sets.counts
            level = levels.of(np.maximum(n, 1))
            higher = levels.of(np.maximum(n * 100 // percent, 1)) > level
            here = fragment_hashes(_only(sets, np.full(len(n), fragments)), level, levels, shared)
            above = fragment_hashes(_only(sets, higher & fragments), level + 1, levels, shared)
            columns = [batch["doc_id"], batch["text_key"], n, set_ids(sets).view(np.int64), level.astype(np.int32)]
            columns += [long_lists(x.hashes, x.bounds) for x in (here, above)]
            names = [c.split()[0] for c in _SETS.split(", ")]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return in_small_batches(docs).select("doc_id", text_key(F.col("text")).alias("text_key"), "text").mapInArrow(read, _SETS)


def _only(sets: Words, chosen: np.ndarray) -> Words:
    kept = np.where(chosen, sets.counts, 0)
    return Words(sets.hashes[np.repeat(chosen, sets.counts)], np.concatenate([[0], np.cumsum(kept)]))


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sorted sets, no more than hold linked ones together.

    Overlaps are counted one fragment of the global order at a time, as products
    of small 0/1 matrices, and summed per pair.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    fragments = 1 + int(sizes.sum()) // FRAGMENT_NGRAMS
    ends = np.linspace(0, 2.0**64, fragments + 1)[1:-1].astype(np.uint64)
    cuts = [[0, *np.searchsorted(s, ends), len(s)] for s in sets]
    overlap = np.zeros((n, n), np.int32)
    for f in range(fragments):
        parts = [s[c[f] : c[f + 1]] for s, c in zip(sets, cuts)]
        _, column, found = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        common = found[column] > 1  # an n-gram of one set only adds to no overlap
        rows = np.repeat(np.arange(n), [len(x) for x in parts])[common]
        column = (np.cumsum(found > 1) - 1)[column[common]]
        order = np.argsort(column, kind="stable")
        rows, column = rows[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
            lo, hi = np.searchsorted(column, [start, start + MATRIX_COLUMNS])
            has = np.zeros((n, MATRIX_COLUMNS), np.float32)
            has[rows[lo:hi], column[lo:hi] - start] = 1
            overlap += (has @ has.T).astype(np.int32)
    out, open_ = [], np.ones(n, bool)
    for start in range(n):
        reached = [start] if open_[start] else []
        open_[start] = False
        while reached:
            a = reached.pop()
            linked = 100 * overlap[a] >= percent * (sizes[a] + sizes - overlap[a])
            near = np.flatnonzero(linked & open_)
            open_[near] = False
            out += [(a, int(b)) for b in near]
            reached += near.tolist()
    return out


def clusters(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Return ``set_id, level, cluster``: sets that meet in a fragment, directly or through others."""
    own, next_ = F.struct("level", F.col("here").alias("f")), F.struct((F.col("level") + 1).alias("level"), F.col("above").alias("f"))

    def entries(shared: KeyFilter | None = None) -> DataFrame:
        # Fragment hashes take more room than texts; they are worked out again where they are needed.
        entered = ngram_sets(docs, size, percent, True, shared).where("set_id != 0").select("set_id", F.explode(F.array(own, next_)).alias("e"))
        return entered.select(F.xxhash64("set_id", "e.level").alias("entry"), "set_id", "e.level", F.explode("e.f").alias("fragment"))

    several = lambda met: met.groupBy("fragment").agg(F.min("entry").alias("a"), F.max("entry").alias("b")).where("a != b")
    shared = KeyFilter(saved(several(entries()).select("fragment"), "shared-fragments"))
    entered = saved(entries(shared).distinct(), "entered-fragments")
    met = entered.join(several(entered).select("fragment", "a"), "fragment")
    met = saved(met.select("entry", "set_id", "level", "a").distinct(), "met-sets")
    named = connected_components(met.select("a", F.col("entry").alias("b")))
    return met.select("entry", "set_id", "level").distinct().join(named, F.col("entry") == F.col("node")).select("set_id", "level", F.col("component").alias("cluster"))


def ngram_links(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the ids of similar, different sets; enough to connect them."""
    levels = Levels(percent)
    members = saved(clusters(docs, size, percent), "clusters")
    # A block holds fewer documents the larger they are.
    per_block = F.greatest(F.lit(1), F.floor(F.lit(BLOCK_NGRAMS) / F.element_at(F.array(*[F.lit(int(x)) for x in levels.starts[1:]]), F.col("level") + 1)))
    blocks = members.groupBy("cluster").agg(F.count("*").alias("n"), F.max(F.least(per_block, F.lit(BLOCK_SETS))).alias("most"))
    blocks = blocks.select("cluster", F.ceil(F.col("n") / F.col("most")).cast("int").alias("blocks"))
    bundles = max(1, members.count() // 256)
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    pair = lambda other: F.xxhash64("cluster", F.least(own, other), F.greatest(own, other))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own)
    tasks = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("cluster"), F.lit(bundles)))).otherwise(F.transform(others, pair))
    one_text = sets.join(members.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("d"))
    placed = members.join(blocks, "cluster").withColumn("tasks", tasks).groupBy("set_id").agg(F.collect_list(F.struct("cluster", "tasks")).alias("places"))
    wanted = saved(one_text.join(placed, "set_id").select("d.doc_id", "d.text_key", "set_id", "places"), "compared-sets")
    known = KeyFilter(wanted.select(F.xxhash64("doc_id", "text_key")))
    docs = docs.select("doc_id", "text").where(F.size(known.partners(F.array(F.xxhash64("doc_id", text_key(F.col("text")))))) > 0)
    joined, name = with_document_facts(docs, wanted, "inner")
    texts = joined.select("text", F.col(name["set_id"]).alias("set_id"), F.explode(name["places"]).alias("p"))
    texts = texts.select("text", "set_id", "p.cluster", F.explode("p.tasks").alias("task"))

    def compare(group: pa.Table) -> pa.Table:
        grams = []
        for part in (part for whole in group.to_batches() for part in row_slices(whole, "text")):
            found = distinct_ngrams(hash_words(part["text"], SPACED), size)
            grams += [found.hashes[lo:hi] for lo, hi in zip(found.bounds, found.bounds[1:])]
        ids, cluster = group["set_id"].to_numpy(), group["cluster"].to_numpy()
        order = np.lexsort((ids, cluster))
        a, b = [], []
        for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            rows = rows[np.unique(ids[rows], return_index=True)[1]]  # repeated rows
            if len(rows) > 1:
                links = linked_pairs([grams[r] for r in rows], percent)
                a += [ids[rows[i]] for i, _ in links]
                b += [ids[rows[j]] for _, j in links]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return texts.groupBy("task").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id, text_key, n_shingles, component_id, group_id`` of every row of ``docs``.

    Documents link when their sets of ``size``-word n-grams have a Jaccard
    similarity of ``percent`` (67 at least) or more. ``component_id`` is the
    smallest ``doc_id`` that can be reached over links, the document's own
    included. ``group_id`` tells components apart also where ids are missing or
    repeated; it is 0 for documents without words.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must lie between 67 and 100")
    sets = saved(ngram_sets(docs, size, percent).select("doc_id", "text_key", "n_shingles", "set_id"), "ngram-sets")
    linked = connected_components(saved(ngram_links(docs, sets, size, percent), "ngram-links"))
    known = sets.join(linked, F.col("set_id") == F.col("node"), "left")
    known = known.withColumn("group_id", F.coalesce("component", "set_id"))
    least = saved(known.where("group_id != 0").groupBy("group_id").agg(F.min("doc_id").alias("least")), "components")
    component = F.when(F.col("group_id") == 0, F.col("doc_id")).otherwise(F.col("least"))
    return known.join(least, ["group_id"], "left").select("doc_id", "text_key", "n_shingles", component.alias("component_id"), "group_id")


def one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: each group of ``near_duplicates`` keeps its smallest ``doc_id``.

    Documents without words stay. Of repeated rows one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    rows = groups.groupBy("group_id", "doc_id", "text_key").agg(F.count("*").alias("rows"))
    first = rows.where("group_id != 0").groupBy("group_id").agg(F.min_by(F.struct("doc_id", "text_key", "rows"), key).alias("d"))
    kept = saved(first.select("d.*").union(rows.where("group_id = 0").select("doc_id", "text_key", "rows")), "kept-documents")
    joined, name = with_document_facts(docs, kept, "inner")
    repeated = F.col(name["rows"]) > 1
    once = joined.where(~repeated).select(*docs.columns)
    return once.union(joined.where(repeated).select(*docs.columns).dropDuplicates(["doc_id", "text"]))
