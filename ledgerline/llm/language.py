"""Language identification from several kinds of evidence.

A text's letters say most about its language, but short texts say little. The
posterior of a language joins, by Bayes' rule,

* the likelihood of the text under a model of letter triples,
* the language that the page's markup or the record declares,
* a prior for its address. Hosts are counted by the language of their texts;
  a host seen rarely leans on its domain, that on its suffix (``fr``), and that
  on the whole collection.

One more candidate, ``und``, gives all letter triples the same probability. It
wins where a text is in none of the known languages.

The triple model knows every language that labels a row. It is fitted on a
bounded sample of each one's rows; the counts of hosts cover all rows.

Odd input: a text without letters, or null, is ``und``. Unknown or missing
declarations and addresses are no evidence. Repeated rows count repeatedly. If
no row is labelled, no language is known and every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import in_small_batches, lower_ascii, saved, unused
from ledgerline.llm.words import row_slices

UNKNOWN = "und"
CODES = 1 << 16
_FOLD = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 0x20
_BLANK = 0x202020 * 2654435761 % (1 << 32) >> 16
_LEVELS = ["host", "domain", "suffix"]


def letter_triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the letter triples of all texts, and where each text's begin and end."""
    texts = texts.fill_null("")
    sizes = pa.compute.binary_length(texts).to_numpy(zero_copy_only=False)
    # Two blanks after each text keep the triples of neighbours apart.
    joined = pa.compute.binary_join_element_wise(texts, "", "  ")
    data = np.frombuffer(joined.buffers()[2], np.uint8)[: int(sizes.sum()) + 2 * len(texts)]
    letters = _FOLD[data]
    codes = np.zeros(len(data), np.uint32)
    codes[:-2] = (letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16) * np.uint32(2654435761) >> 16
    codes[-2:] = _BLANK
    return codes, np.concatenate([[0], np.cumsum(sizes + 2, dtype=np.int64)])


class TripleModel:
    """Log-probabilities of letter triples: a row for each language, then one for ``und``."""

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages, self.table = languages, table

    def score(self, texts: pa.Array) -> np.ndarray:
        """The log-likelihood of each text (rows) under each candidate (columns)."""
        codes, bounds = letter_triples(texts)
        return np.stack([np.add.reduceat(row.take(codes), bounds[:-1], dtype=np.float64) for row in self.table], axis=1)


def fit_triple_model(labelled: DataFrame, train_rows: int = 10_000, least_rows: int = 1000, seed: int = 1) -> TripleModel:
    """Fit on about ``train_rows`` random rows of ``labelled`` (``text``, ``lang``).

    Languages with fewer than ``least_rows`` among them get about so many, or all they have.
    """
    labelled = in_small_batches(labelled).where("text is not null and lang is not null").select("text", "lang")
    sizes = dict(labelled.groupBy("lang").count().collect())
    share = train_rows / max(1, sum(sizes.values()))
    shares = {lang: min(1.0, max(share, least_rows / n)) for lang, n in sizes.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in row_slices(whole, "text")):
            langs = batch["lang"].to_numpy(zero_copy_only=False)
            for lang in set(langs):
                codes, _ = letter_triples(batch["text"].filter(pa.array(langs == lang)))
                n = np.bincount(codes, minlength=CODES)
                code = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(code)), pa.array(code), pa.array(n[code])], ["lang", "code", "n"])

    sampled = labelled.sampleBy("lang", shares, seed) if share < 1 else labelled
    counts = sampled.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counts["lang"]))
    table = np.zeros((len(languages) + 1, CODES))
    table[[languages.index(x) for x in counts["lang"]], counts["code"]] = counts["n"]
    table[:, _BLANK] = 0
    table = np.log((table + 0.1) / (table + 0.1).sum(axis=1, keepdims=True))
    table[:, _BLANK] = 0
    return TripleModel(languages, table.astype(np.float32))


def address_levels(host: Column) -> list[Column]:
    """A host, its registered domain and its suffix, as far as it has them."""
    return [host, F.substring_index(host, ".", -2), F.when(host.contains("."), F.substring_index(host, ".", -1))]


def host_priors(scored: DataFrame, languages: list[str], weight: float = 20.0) -> DataFrame:
    """Return ``host, prior``: log-probabilities of ``languages`` for every host.

    Each level counts as much as its own texts, plus ``weight`` texts spread
    like the next wider level. ``scored`` has ``host`` and ``text_lang``.
    """
    counts = [F.count_if(F.col("text_lang") == x).alias(f"n{i}") for i, x in enumerate(languages)]
    names = [f"n{i}" for i in range(len(languages))]
    address = [c.alias(n) for c, n in zip(address_levels(F.col("host")), _LEVELS)]
    hosts = saved(scored.where("host is not null").groupBy("host").agg(*counts).select(*address, *names), "host-languages")

    def shares(prior: Column | None) -> Column:
        total = reduce(lambda a, b: a + b, [F.col(n) for n in names])
        wider = lambda i: F.lit(1.0 / len(names)) if prior is None else F.get(prior, F.lit(i))
        return F.array(*[(F.col(n) + weight * wider(i)) / (total + weight) for i, n in enumerate(names)])

    sums = [F.sum(n).alias(n) for n in names]
    table = hosts.agg(*[F.coalesce(s, F.lit(0)).alias(n) for s, n in zip(sums, names)]).select(F.lit(1).alias("all"), shares(None).alias("wider"))
    by = "all"
    for level in reversed(_LEVELS):
        above = {"suffix": F.lit(1), "domain": F.col("suffix"), "host": F.col("domain")}[level]
        own = hosts.groupBy(level, above.alias("_up")).agg(*sums)
        own = own.join(table.withColumnRenamed(by, "_by"), F.col("_up").eqNullSafe(F.col("_by")))
        table, by = own.select(level, shares(F.col("wider")).alias("wider")), level
    return saved(table.select("host", F.transform("wider", lambda x: F.log(x)).alias("prior")), "host-priors")


def identify_languages(
    rows: DataFrame, model: TripleModel, text: str = "text", declared: str | None = None, host: str | None = None,
    trust_text: float = 0.3, trust_declared: float = 0.9,
) -> tuple[DataFrame, str]:
    """``rows`` with an added struct column, whose name is returned too.

    It holds ``lang``, its posterior probability ``confidence``, and
    ``text_lang``, the language by the text alone. ``declared`` and ``host``
    name the columns with such evidence. Letter triples overlap and so repeat
    each other; ``trust_text`` is the part of their evidence that counts.
    ``trust_declared`` is the share of declarations that are right.
    """
    spark, known = rows.sparkSession, model.languages
    shipped = spark.sparkContext.broadcast(model)  # CODES numbers for each language

    @F.arrow_udf("array<double>")
    def likelihood(texts: pa.Array) -> pa.Array:
        parts = [shipped.value.score(p["text"]) for p in row_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
        scores = np.concatenate(parts) if parts else np.empty((0, len(known) + 1))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(scores) + 1) * scores.shape[1], pa.int32()), pa.array(scores.ravel()))

    candidates = F.array(*[F.lit(x) for x in [*known, UNKNOWN]])
    best = lambda scores: F.array_max(F.zip_with(scores, candidates, lambda s, x: F.struct(s.alias("score"), x.alias("lang"))))
    seen, out, prior = (unused(rows, x) for x in ("_likelihood", "language", "_prior"))
    scored = in_small_batches(rows).withColumn(seen, likelihood(F.col(text)))
    evidence = F.transform(seen, lambda x: x * trust_text)
    if host and known:
        by_text = best(F.col(seen))["lang"]
        priors = host_priors(scored.select(F.col(host).alias("host"), by_text.alias("text_lang")), known)
        priors = priors.select(F.col("host").alias(f"{prior}_host"), F.array_append("prior", F.lit(float(np.log(0.01)))).alias(prior))
        scored = scored.join(priors, F.col(host) == F.col(f"{prior}_host"), "left")
        evidence = F.zip_with(evidence, F.coalesce(prior, F.array_repeat(F.lit(0.0), len(known) + 1)), lambda a, b: a + b)
    if declared and known:
        said = F.substring(lower_ascii(F.trim(declared)), 1, 2)
        right, wrong = float(np.log(trust_declared)), float(np.log((1 - trust_declared) / len(known)))
        usable = said.isin(*known)
        evidence = F.zip_with(evidence, candidates, lambda a, x: a + F.when(usable, F.when(said == x, right).otherwise(wrong)).otherwise(0.0))
    weighed = unused(rows, "_evidence")
    scored = scored.withColumn(weighed, evidence)
    won, top = best(F.col(weighed)), F.array_max(weighed)
    silent = F.aggregate(seen, F.lit(0.0), lambda a, x: a + x) == 0
    total = F.aggregate(F.transform(weighed, lambda x: F.exp(x - top)), F.lit(0.0), lambda a, x: a + x)
    answer = F.struct(
        F.when(silent, F.lit(UNKNOWN)).otherwise(won["lang"]).alias("lang"),
        F.when(silent, F.lit(0.0)).otherwise(1 / total).alias("confidence"),
        F.when(silent, F.lit(UNKNOWN)).otherwise(best(F.col(seen))["lang"]).alias("text_lang"),
    )
    return scored.select(*rows.columns, answer.alias(out)), out


def page_text(html: Column) -> Column:
    """What a page shows: its markup without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def declared_language(html: Column) -> Column:
    """The ``lang`` attribute of a page's ``html`` tag, null without one."""
    return F.nullif(F.regexp_extract(html, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]+)""", 1), F.lit(""))
