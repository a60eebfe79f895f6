"""Service mix, revenue shares and conversion against target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import ratio, ratio_or_zero, round_half_even

D = "decimal(38,2)"


def _per_service(cfg: ReportConfig, count_col: str = "conversions") -> F.Column:
    """Array of (service, count, revenue) structs from the wide per-service sums."""
    return F.array(
        *[
            F.struct(
                F.lit(s).alias("service"),
                F.col(f"n_{s}").alias(count_col),
                F.col(f"r_{s}").alias("revenue"),
            )
            for s in cfg.services
        ]
    )


def _wide_sums(fact: DataFrame, keys: list[str], cfg: ReportConfig, extra: list[F.Column] = ()) -> DataFrame:
    aggs = []
    for s in cfg.services:
        aggs.append(F.sum(s).cast("bigint").alias(f"n_{s}"))
        aggs.append(F.sum(f"{s}_rev").cast(D).alias(f"r_{s}"))
    return fact.groupBy(*keys).agg(*aggs, *extra)


def service_totals_long(fact: DataFrame, services: DataFrame, cfg: ReportConfig, keys: list[str]) -> DataFrame:
    """Per key and catalogue service: revenue, bookings, revenue share and average ticket.

    One aggregation computes all per-service sums side by side (a single scan
    and shuffle), then ``inline`` turns them into rows.
    """
    total = sum((F.col(f"{s}_rev") for s in cfg.services), F.lit(0))
    wide = _wide_sums(fact, keys, cfg, [F.sum(total).cast(D).alias("grand")])
    long = wide.select(*keys, "grand", F.inline(_per_service(cfg)))
    pos = services.select("service", "position")
    return long.join(pos, "service").select(
        *keys, "service", "position", "revenue",
        ratio_or_zero("revenue", "grand").alias("rev_share"),
        "conversions",
        ratio_or_zero("revenue", "conversions").alias("avg_ticket"),
    )


def service_mix(fact: DataFrame, services: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per fiscal year and service, in position order."""
    return service_totals_long(fact, services, cfg, ["fiscal_year"]).select(
        "fiscal_year", "service", "position", "revenue", "rev_share", "conversions", "avg_ticket"
    ).orderBy("fiscal_year", "position")


def service_share_by_centre(fact: DataFrame, services: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Each service's share of a centre's annual revenue, percent to one decimal."""
    total = sum((F.col(f"{s}_rev") for s in cfg.services), F.lit(0))
    wide = _wide_sums(fact, ["fiscal_year", "ctr_id", "centre"], cfg, [F.sum(total).cast(D).alias("grand")])
    long = wide.select("fiscal_year", "ctr_id", "centre", "grand", F.inline(_per_service(cfg)))
    pos = services.select("service")
    return long.join(pos, "service").select(
        "fiscal_year", "ctr_id", "centre", "service", "revenue",
        round_half_even(ratio("revenue", "grand") * 100, 1).alias("share_pct"),
    )


def base_targets(prices: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Base-scenario conversion rate per service, as a double."""
    return prices.where(F.col("scenario_id") == cfg.base_scenario).select(
        "service", F.col("conversion_rate").cast("double").alias("target")
    )


def conversion_vs_target(fact: DataFrame, services: DataFrame, prices: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Actual bookings ÷ walk-ins per service and fiscal year against the base target."""
    aggs = [F.sum(s).cast("bigint").alias(f"n_{s}") for s in cfg.services]
    wide = fact.groupBy("fiscal_year").agg(F.sum("walk_ins").alias("walk_ins"), *aggs)
    arr = F.array(*[F.struct(F.lit(s).alias("service"), F.col(f"n_{s}").alias("bookings")) for s in cfg.services])
    long = wide.select("fiscal_year", "walk_ins", F.inline(arr))
    pos = services.select("service", "position")
    tgt = base_targets(prices, cfg)
    j = long.join(pos, "service").join(tgt, "service", "left")
    actual = ratio("bookings", "walk_ins")
    out = j.select("fiscal_year", "service", "position", "target", actual.alias("actual"))
    out = out.withColumn("variance_pp", (F.col("actual") - F.col("target")) * 100)
    return out.withColumn("on_target", F.col("variance_pp") >= 0).orderBy("fiscal_year", "position")


def conversion_vs_target_by_centre(fact: DataFrame, services: DataFrame, prices: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per centre, service and fiscal year: bookings ÷ walk-ins against the base target."""
    aggs = [F.sum(s).cast("bigint").alias(f"n_{s}") for s in cfg.services]
    wide = fact.groupBy("fiscal_year", "ctr_id").agg(F.sum("walk_ins").cast("bigint").alias("walk_ins"), *aggs)
    arr = F.array(*[F.struct(F.lit(s).alias("service"), F.col(f"n_{s}").alias("bookings")) for s in cfg.services])
    long = wide.select("fiscal_year", "ctr_id", "walk_ins", F.inline(arr))
    pos = services.select("service")
    tgt = base_targets(prices, cfg)
    j = long.join(pos, "service").join(tgt, "service", "left")
    actual = ratio("bookings", "walk_ins")
    return j.select(
        "fiscal_year", "ctr_id", "service", "walk_ins", "bookings", "target",
        actual.alias("actual"), ((actual - F.col("target")) * 100).alias("variance_pp"),
    )
