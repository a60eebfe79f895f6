"""URL filtering by hand-kept rules and by token combinations mined from labels.

Hand-kept rules name a host and a path; they cover the host's subdomains and
everything below the path, and the longest one decides. For all other URLs,
association rules speak: FP-growth finds combinations of URL tokens (host
labels, path words, query names) that occur in enough labelled URLs, and a
combination blocks where enough of those URLs were labelled bad.

A mined rule is looked up by its rarest token only, then checked in full, so
common tokens such as ``com`` join with next to nothing.

Odd input: a URL that is null or has no ``://`` has an empty host and path, and
no hand-kept rule fits it. Repeated rows each get their verdict. Without labels,
or with too few of them, nothing is mined and unruled URLs are allowed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import lower_ascii, saved

ALLOW, BLOCK = "allow", "block"
_BAD = "labelled bad"
_MINED = "rule_id long, tokens array<string>, confidence double, support double, rarest string"


class UrlRule(NamedTuple):
    """``action`` for ``host`` and its subdomains where the path starts with ``path``."""

    action: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The different tokens of a URL; numbers count as one token, ``#``."""
    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind), x))

    path = F.regexp_replace(lower_ascii(url_path(url)), "[0-9]+", "#")
    keys = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit("[?&]([^=&#]+)"), F.lit(1))
    return F.array_distinct(
        F.concat(named("host ", F.split(url_host(url), r"\.")), named("path ", F.split(path, r"[/._-]+")), named("query ", keys))
    )


def mine_url_rules(labelled: DataFrame, min_support: float = 0.001, min_urls: int = 20, min_confidence: float = 0.8) -> DataFrame:
    """Token combinations of which at least ``min_confidence`` of the URLs are bad.

    ``labelled`` has ``url`` and the boolean ``bad``. A combination counts if
    bad URLs with it make up ``min_support`` of all labelled URLs and number
    ``min_urls``. Tokens that occur in exactly the same URLs enter as one,
    because every subset of them would be a rule of its own.
    """
    spark = labelled.sparkSession
    known = labelled.where("url is not null and bad is not null").select("url", "bad").distinct()
    tokens = saved(known.select("url", "bad", F.explode(url_tokens(F.col("url"))).alias("token")), "url-tokens")
    total = known.count()
    if total < min_urls:
        return spark.createDataFrame([], _MINED)
    support = max(min_support, min_urls / total)
    counts = (
        tokens.groupBy("token")
        .agg(F.count("*").alias("urls"), F.bit_xor(F.xxhash64("url", "bad")).alias("which"))
        .where(F.col("urls") >= support * total)
        .groupBy("urls", "which")
        .agg(F.min("token").alias("token"))
    )
    baskets = (
        tokens.join(counts, "token")
        .groupBy("url", "bad")
        .agg(F.collect_set("token").alias("tokens"))
        .select(F.when(F.col("bad"), F.array_append("tokens", F.lit(_BAD))).otherwise(F.col("tokens")).alias("items"))
    )
    # URLs without a common token still count towards the support.
    share = min(1.0, support * total / max(1, (baskets := saved(baskets, "url-baskets")).count()))
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(_BAD))).select(
        F.xxhash64(F.array_sort("antecedent")).alias("rule_id"), F.array_sort("antecedent").alias("tokens"), "confidence", "support"
    )
    rarest = (
        rules.select("rule_id", F.explode("tokens").alias("token"))
        .join(counts, "token")
        .groupBy("rule_id")
        .agg(F.min_by("token", F.struct("urls", "token")).alias("rarest"))
    )
    return saved(rules.join(rarest, "rule_id"), "url-rules")


def judge_urls(pages: DataFrame, rules: list[UrlRule], mined: DataFrame) -> DataFrame:
    """Return ``page_id, url, host, path, rule, verdict, mined_rule, confidence`` of every page.

    ``rule`` is the hand-kept rule that decides, such as ``example.com/en/``;
    where it is null, ``mined_rule`` holds the surest mined one, if any fits.
    """
    urls = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fitting = F.lit(None).cast("struct<rule:string,action:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest is asked first
        fits = (F.concat(F.lit("."), F.col("host")).endswith("." + r.host)) & F.col("path").startswith(r.path)
        fitting = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.action).alias("action"))).otherwise(fitting)
    judged = urls.withColumn("fitting", fitting)
    hits = (
        judged.where("fitting is null")
        .select("url")
        .distinct()
        .withColumn("having", url_tokens(F.col("url")))
        .select("url", "having", F.explode("having").alias("token"))
        .join(mined, F.col("token") == F.col("rarest"))
        .where(F.size(F.array_except("tokens", "having")) == 0)
        .groupBy("url")
        .agg(F.max(F.struct("confidence", "support", "tokens")).alias("best"))
    )
    return judged.join(hits, "url", "left").select(
        "page_id", "url", "host", "path",
        F.col("fitting.rule").alias("rule"),
        F.coalesce("fitting.action", F.when(F.col("best").isNotNull(), F.lit(BLOCK)), F.lit(ALLOW)).alias("verdict"),
        F.col("best.tokens").alias("mined_rule"),
        F.col("best.confidence").alias("confidence"),
    )
