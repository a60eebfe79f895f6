"""Visit-level analytics: footfall, lateness, retention and conversion funnels.

Visits count as in the daily fact (see ``ledgerline.operators.activity``).
Copies of a visit are identical rows, so a visit id is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import ratio
from ledgerline.functions.periods import fiscal_year, month_index
from ledgerline.operators.activity import (
    calendar_visits,
    current_bookings,
    known_centres,
    service_codes,
)
from ledgerline.operators.calendar import weekday_day_counts

MICROS_PER_HOUR = 3_600_000_000


def _fy(cfg: ReportConfig) -> F.Column:
    return fiscal_year(F.col("date"), cfg.fiscal_start_month)


def registered_visits(visits: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Calendar visits with a visitor id: (visit_id, ctr_id, visitor_id, date, fiscal_year).

    Centre ids are not checked yet; callers keep known centres after they
    aggregate.
    """
    v = visits.select("visit_id", "ctr_id", "visited_at", "visitor_id").where(F.col("visitor_id").isNotNull())
    return calendar_visits(v, cfg).select("visit_id", "ctr_id", "visitor_id", "date", _fy(cfg).alias("fiscal_year"))


def repeat_visitor_rate(visits: DataFrame, centres: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Registered visitors per centre-year and the share with two or more distinct visits.

    The first aggregation is keyed on (centre, year, visitor), which spreads
    a busy centre over all reducers; unknown centres are dropped from its
    output, and the second aggregation merges per-visitor flags.
    """
    per_visitor = registered_visits(visits, cfg).groupBy("fiscal_year", "ctr_id", "visitor_id").agg(
        F.count_distinct("visit_id").alias("n")
    )
    out = known_centres(per_visitor, centres).groupBy("fiscal_year", "ctr_id").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("n") >= 2).alias("repeat_visitors")
    )
    return out.withColumn("repeat_share", ratio("repeat_visitors", "visitors"))


def approx_distinct_visitors(visits: DataFrame, centres: DataFrame, cfg: ReportConfig, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct registered visitors per centre-year.

    Sketches are built map-side and merged, so the shuffle carries a fixed
    size per group whatever the number of visits. ``rsd`` 0.01 keeps the
    estimate well within 5% of the exact count.
    """
    est = registered_visits(visits, cfg).groupBy("fiscal_year", "ctr_id").agg(
        F.approx_count_distinct("visitor_id", rsd).cast("double").alias("visitors_est")
    )
    return known_centres(est, centres).select("fiscal_year", "ctr_id", "visitors_est")


def visitor_cohorts(visits: DataFrame, centres: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Monthly retention by the calendar month of each visitor's first counted visit.

    Visitor-months are deduplicated, then the first month comes from a window
    over each visitor's own months (a handful of rows), so no visitor-level
    join is needed.
    """
    per_centre = registered_visits(visits, cfg).select(
        "visitor_id", "ctr_id", month_index(F.year("date"), F.month("date")).alias("mi")
    ).distinct()
    vm = known_centres(per_centre, centres).select("visitor_id", "mi").distinct()
    w = Window.partitionBy("visitor_id")
    tagged = vm.withColumn("cohort", F.min("mi").over(w)).withColumn("months_since", (F.col("mi") - F.col("cohort")).cast("int"))
    counts = tagged.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active"))
    sizes = counts.where(F.col("months_since") == 0).select("cohort", F.col("active").alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        (F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        "months_since", "cohort_size", "active",
    )


def footfall_by_hour(spark, visits: DataFrame, centres: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Counted visits per centre, weekday and hour, and the average per calendar day."""
    v = calendar_visits(visits.select("visit_id", "ctr_id", "visited_at"), cfg).dropDuplicates(["visit_id"])
    agg = v.groupBy(
        "ctr_id", F.weekday("date").alias("weekday"), F.hour("visited_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("visits"))
    agg = known_centres(agg, centres)
    days = F.broadcast(weekday_day_counts(spark, cfg))
    return agg.join(days, "weekday").select(
        "ctr_id", F.col("weekday").cast("int"), F.col("hour").cast("int"), "visits",
        ratio("visits", "calendar_days").alias("avg_per_day"),
    )


def _hours(start: F.Column, end: F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / MICROS_PER_HOUR


def visit_lateness(visits: DataFrame, centres: DataFrame) -> DataFrame:
    """Share of visit records arriving over 24 hours late, and the longest delay, per centre-month."""
    v = (
        visits.select("visit_id", "ctr_id", "visited_at", "recorded_at")
        .where(F.col("visited_at").isNotNull() & F.col("ctr_id").isNotNull())
        .dropDuplicates(["visit_id"])
    )
    late = F.col("recorded_at") > F.col("visited_at") + F.expr("INTERVAL 24 HOURS")
    agg = v.groupBy("ctr_id", F.year("visited_at").alias("year"), F.month("visited_at").alias("month_num")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(late).alias("late_visits"),
        F.max(_hours(F.col("visited_at"), F.col("recorded_at"))).alias("max_delay_hours"),
    )
    return known_centres(agg, centres).select(
        "ctr_id", F.col("year").cast("int"), F.col("month_num").cast("int"), "visits", "late_visits",
        ratio("late_visits", "visits").alias("late_share"), "max_delay_hours",
    )


def late_restatements(visits: DataFrame, centres: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Centre-days whose walk-in count grew after the day closed (end of the next day)."""
    v = calendar_visits(visits.select("visit_id", "ctr_id", "visited_at", "recorded_at"), cfg)
    known = F.col("recorded_at") < F.date_add(F.col("date"), 2).cast("timestamp_ntz")
    once = v.groupBy("ctr_id", "date", "visit_id").agg(F.max(known).alias("known"))
    agg = once.groupBy("ctr_id", "date").agg(
        F.count_if("known").alias("walk_ins_at_close"), F.count(F.lit(1)).alias("walk_ins_final")
    )
    out = known_centres(agg, centres).withColumn("late_added", F.col("walk_ins_final") - F.col("walk_ins_at_close"))
    return out.where(F.col("late_added") > 0)


def visit_conversion_funnel(
    visits: DataFrame, conversions: DataFrame, centres: DataFrame, services: DataFrame, cfg: ReportConfig
) -> DataFrame:
    """Per centre-month: counted visits, visits with a current booking, booked and cancelled.

    Bookings are reduced to one row per visit id (booked and cancelled counts)
    before the join, and both sides of the join are keyed on visit_id, which is
    evenly spread. Bookings without a visit id never reach the join.
    """
    v = calendar_visits(visits.select("visit_id", "ctr_id", "visited_at"), cfg).dropDuplicates(["visit_id"])
    cur = current_bookings(conversions.select("conv_id", "visit_id", "service", "status", "updated_at"), ("visit_id", "service", "status"))
    linked = (
        cur.where(F.col("visit_id").isNotNull())
        .join(service_codes(services), "service", "left_semi")
        .groupBy("visit_id")
        .agg(
            F.count_if(F.col("status") == "booked").alias("booked"),
            F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        )
    )
    j = v.join(linked, "visit_id", "left")
    agg = j.groupBy(
        _fy(cfg).alias("fiscal_year"), "ctr_id", F.year("date").alias("year"), F.month("date").alias("month_num")
    ).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("booked") > 0).alias("converted_visits"),
        F.coalesce(F.sum("booked"), F.lit(0)).cast("bigint").alias("booked"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).cast("bigint").alias("cancelled"),
    )
    return known_centres(agg, centres).select(
        "fiscal_year", "ctr_id", F.col("year").cast("int"), F.col("month_num").cast("int"),
        "visits", "converted_visits", "booked", "cancelled",
        ratio("converted_visits", "visits").alias("conv_share"),
    )


def visit_conversion_funnel_by_service(
    visits: DataFrame, conversions: DataFrame, centres: DataFrame, services: DataFrame, cfg: ReportConfig
) -> DataFrame:
    """Per centre-month and service: counted visits, and those with a current booking of the service.

    Every service has a row for each centre-month with visits, also without bookings.
    """
    months = ["fiscal_year", "ctr_id", "year", "month_num"]
    v = calendar_visits(visits.select("visit_id", "ctr_id", "visited_at"), cfg).dropDuplicates(["visit_id"]).select(
        "visit_id", _fy(cfg).alias("fiscal_year"), "ctr_id", F.year("date").alias("year"), F.month("date").alias("month_num")
    )
    versions = conversions.select("conv_id", "visit_id", "service", "status", "updated_at")
    booked = current_bookings(versions, ("visit_id", "service", "status")).where("status = 'booked' and visit_id is not null")
    converted = v.join(booked.select("visit_id", "service").distinct(), "visit_id")
    converted = converted.groupBy(*months, "service").agg(F.count(F.lit(1)).alias("converted_visits"))
    catalogue = services.agg(F.collect_set("service")).scalar()
    monthly = known_centres(v.groupBy(*months).agg(F.count(F.lit(1)).alias("visits")), centres)
    rows = monthly.withColumn("service", F.explode(catalogue)).join(converted, [*months, "service"], "left")
    rows = rows.withColumn("converted_visits", F.coalesce("converted_visits", F.lit(0)).cast("bigint"))
    return rows.select(*months, "service", "visits", "converted_visits", ratio("converted_visits", "visits").alias("conv_share"))


def service_cross_sell(
    visits: DataFrame, conversions: DataFrame, centres: DataFrame, services: DataFrame, cfg: ReportConfig
) -> DataFrame:
    """Visits that led to both services of a pair, and their lift over chance, per fiscal year.

    Visits are first counted by the set of services they led to. There are few
    such sets, so pairs are formed from sets, never from visits or bookings.
    """
    v = calendar_visits(visits.select("visit_id", "ctr_id", "visited_at"), cfg).dropDuplicates(["visit_id"])
    versions = conversions.select("conv_id", "visit_id", "service", "status", "updated_at")
    booked = current_bookings(versions, ("visit_id", "service", "status")).where("status = 'booked' and visit_id is not null")
    taken = booked.join(service_codes(services), "service", "left_semi").groupBy("visit_id").agg(F.array_sort(F.collect_set("service")).alias("taken"))
    sets = v.join(taken, "visit_id", "left").groupBy(_fy(cfg).alias("fiscal_year"), "ctr_id", "taken").agg(F.count(F.lit(1)).alias("n"))
    years = F.explode(F.array(*[F.lit(y) for y in cfg.fiscal_years]))  # also those without visits
    no_visits = services.limit(1).select(years.alias("fiscal_year"), F.lit(None).cast("array<string>").alias("taken"), F.lit(0).cast("bigint").alias("n"))
    sets = known_centres(sets, centres).groupBy("fiscal_year", "taken").agg(F.sum("n").alias("n")).unionByName(no_visits)

    catalogue = services.agg(F.array_sort(F.collect_set(F.struct("position", "service")))).scalar()
    sets = sets.withColumn("all", catalogue).withColumn("a", F.explode("all"))
    sets = sets.withColumn("b", F.explode("all")).where(F.col("b") > F.col("a"))
    has = lambda s: F.coalesce(F.array_contains("taken", F.col(f"{s}.service")), F.lit(False))
    visits_with = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    out = sets.groupBy("fiscal_year", F.col("a.service").alias("service_a"), F.col("b.service").alias("service_b")).agg(
        visits_with(has("a")).alias("visits_a"), visits_with(has("b")).alias("visits_b"),
        visits_with(has("a") & has("b")).alias("visits_both"), F.sum("n").alias("n"),
    )
    lift = ratio(F.col("visits_both").cast("double") * F.col("n"), F.col("visits_a").cast("double") * F.col("visits_b"))
    return out.select("fiscal_year", "service_a", "service_b", "visits_a", "visits_b", "visits_both", lift.alias("lift"))
