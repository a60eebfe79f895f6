"""Why revenue changed: between fiscal years, and after a month was closed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.functions.arith import cents, ratio
from ledgerline.functions.periods import fiscal_year, is_working_day
from ledgerline.operators.activity import service_codes
from ledgerline.operators.calendar import centre_day_grid

D = "decimal(38,2)"


def revenue_change_drivers(fact: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Split each centre's revenue change between the last two fiscal years into its causes.

    The walk-in effect is the change if every service had kept its revenue per
    walk-in; each service's effect is what its revenue per walk-in adds. They
    add up to the whole change. Without walk-ins in the first year there is
    nothing to compare with, and they are null.
    """
    before, after = sorted(cfg.fiscal_years)[-2:]
    of = lambda year, c: F.coalesce(F.sum(F.when(F.col("fiscal_year") == year, F.col(c))), F.lit(0))
    measures = {"walk_ins": "walk_ins", "rev": "total_rev"} | {s: f"{s}_rev" for s in cfg.services}
    sums = [of(year, c).alias(f"{name}_{k}") for k, year in enumerate((before, after)) for name, c in measures.items()]
    per = fact.groupBy("ctr_id").agg(*sums)
    growth = ratio("walk_ins_1", "walk_ins_0")
    rounded = lambda effect: F.round(effect, 2)
    return per.select(
        "ctr_id",
        (F.col("rev_1") - F.col("rev_0")).cast(D).alias("rev_change"),
        rounded(ratio((F.col("walk_ins_1") - F.col("walk_ins_0")) * F.col("rev_0").cast("double"), "walk_ins_0")).alias("walk_in_effect"),
        *[rounded(F.col(f"{s}_1").cast("double") - F.col(f"{s}_0").cast("double") * growth).alias(f"{s}_effect") for s in cfg.services],
    )


def month_close_restatement(
    conversions: DataFrame, centres: DataFrame, services: DataFrame, prices: DataFrame, cfg: ReportConfig
) -> DataFrame:
    """Each centre-month's revenue when the month ended, and as it stands now.

    A booking version is what was known at its month's close if it was written
    before the close and the next version was not. That takes one window over
    each booking's versions; the same window tells the current version.
    ``prices`` are those of the base scenario.
    """
    first = dt.datetime.combine(cfg.first_day, dt.time())
    versions = conversions.where(F.col("updated_at") >= F.lit(first).cast("timestamp_ntz")).select(
        "conv_id", "updated_at", "ctr_id", "service", (F.col("status") == "booked").alias("booked"), F.to_date("booked_at").alias("date")
    )
    close = F.add_months(F.trunc("date", "month"), 1).cast("timestamp_ntz")
    next_version = F.lead("updated_at").over(Window.partitionBy("conv_id").orderBy("updated_at"))
    versions = versions.repartition("conv_id").dropDuplicates(["conv_id", "updated_at"]).withColumn("next", next_version)
    versions = versions.withColumn("final", F.col("next").isNull()).withColumn(
        "closing", (F.col("updated_at") < close) & (F.col("final") | (F.col("next") >= close))
    )
    counted = versions.where(F.col("booked") & (F.col("final") | F.col("closing")) & is_working_day(F.col("date"), cfg) & F.col("ctr_id").isNotNull())
    counted = counted.join(service_codes(services), "service", "left_semi")
    same_place = Window.partitionBy("conv_id", "ctr_id", F.trunc("date", "month"))
    counted = counted.withColumns({"was": F.bool_or("closing").over(same_place), "is": F.bool_or("final").over(same_place)})
    daily = counted.groupBy("date", "ctr_id", "service").agg(
        F.count_if("closing").alias("n_close"),
        F.count_if("final").alias("n_final"),
        F.count_if(F.col("closing") & ~F.col("is")).alias("removed"),
        F.count_if(F.col("final") & ~F.col("was")).alias("added"),
    )
    months = ["ctr_id", "year", "month_num"]
    of_month = [F.year("date").alias("year"), F.month("date").alias("month_num")]
    priced = daily.join(prices.select("service", "unit_price"), "service", "left")
    moved = priced.groupBy("ctr_id", *of_month).agg(
        F.sum(cents(F.col("n_close") * F.col("unit_price"))).alias("at_close"),
        F.sum(cents(F.col("n_final") * F.col("unit_price"))).alias("now"),
        F.sum("removed").alias("removed"), F.sum("added").alias("added"),
    )
    grid = centre_day_grid(centres, cfg).select(fiscal_year(F.col("date"), cfg.fiscal_start_month).alias("fiscal_year"), "ctr_id", *of_month).distinct()
    money, count = (lambda c: F.coalesce(c, F.lit(0)).cast(D)), (lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(f"bookings_{c}"))
    out = grid.join(moved, months, "left").select(
        "fiscal_year", *months, money("at_close").alias("revenue_at_close"), money("now").alias("revenue_final"), count("removed"), count("added")
    )
    restated = (F.col("revenue_final") - F.col("revenue_at_close")).cast(D).alias("restated")
    return out.select("fiscal_year", *months, "revenue_at_close", "revenue_final", restated, "bookings_removed", "bookings_added")
