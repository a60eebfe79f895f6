"""Report packs: build a page's reports in one run and write each as a table.

A pack first materialises the daily fact once (written as Parquet,
partitioned by fiscal year, which also cuts the lineage back to the raw
records), then computes every report of the page from that stored fact and
writes it below the pack's output folder. The returned manifest lists each
written report and its row count, read back from the written files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_CONFIG, ReportConfig
from ledgerline.operators import daily, profitability, revenue, services
from ledgerline.operators import fact as fact_ops
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import Tables


def store_fact(fact: DataFrame, path: str, cfg: ReportConfig) -> DataFrame:
    """Write the fact partitioned by fiscal year and read it back in column order."""
    fact.write.mode("errorifexists").partitionBy("fiscal_year").parquet(path)
    # An empty fact leaves no file to infer the schema from.
    return fact.sparkSession.read.schema(fact.schema).parquet(path).select(*fact_ops.fact_columns(cfg))


def stored_or_built_fact(tables: Tables, cfg: ReportConfig, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The fact that ``cfg`` names, or else one built from raw records; with ``days``, only from the first to the last."""
    built = fact_ops.daily_fact(tables, cfg, days)
    if cfg.stored_fact is None:
        return built
    fact = built.sparkSession.read.schema(built.schema).parquet(cfg.stored_fact).select(*fact_ops.fact_columns(cfg))
    fact = fact.where(F.col("fiscal_year").isin(*cfg.fiscal_years))
    if days:
        years = [d.year - (d.month < cfg.fiscal_start_month) for d in days]  # partitions of the stored fact
        fact = fact.where(F.col("fiscal_year").between(*years) & F.col("date").between(F.lit(days[0]), F.lit(days[1])))
    return fact


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report to ``out_dir/<name>`` and return (report, rows) per report."""
    rows = []
    for name, df in reports.items():
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, rows bigint")


class PackInputs:
    """The stored fact and the costs shared by the reports of a pack.

    ``days`` (first, last) narrows the stored fact to the rows the pack reads
    (a day or a month-to-date slice); only records that can affect those days
    are read. A fact that ``cfg`` names is used as it is.
    """

    def __init__(self, spark: SparkSession, tables: Tables, out_dir: str, cfg: ReportConfig, days=None):
        self.spark, self.tables, self.cfg = spark, tables, cfg
        if cfg.stored_fact is None:
            store_fact(fact_ops.daily_fact(tables, cfg, days), f"{out_dir}/_fact", cfg)
            cfg = cfg.with_(stored_fact=f"{out_dir}/_fact")
        self.fact = stored_or_built_fact(tables, cfg, days)
        self.costs = fact_ops.centre_costs(tables.centres, tables.scenarios, cfg)
        self.prices = fact_ops.unit_prices(tables.scenarios, tables.scenario_rates)


def executive_reports(p: PackInputs) -> dict[str, DataFrame]:
    pnl = profitability.centre_pnl(p.fact, p.costs)
    mix = services.service_mix(p.fact, p.tables.services, p.cfg)
    return {
        "executive_kpis": profitability.executive_kpis(p.fact, p.costs, p.cfg),
        "monthly_by_centre": revenue.monthly_by_centre(p.fact),
        "monthly_totals": revenue.monthly_totals(p.fact),
        "centre_pnl": pnl,
        "service_mix": mix,
        "key_insights": profitability.key_insights(pnl, mix, p.cfg),
    }


def day_reports(p: PackInputs, d: dt.date) -> dict[str, DataFrame]:
    return {
        "day_kpis": daily.day_kpis(p.fact, d, p.cfg),
        "day_by_centre": daily.day_by_centre(p.fact, d, p.cfg),
        "day_by_service": daily.day_by_service(p.fact, d, p.tables.services, p.cfg),
    }


def mtd_reports(p: PackInputs, d: dt.date) -> dict[str, DataFrame]:
    in_range = F.col("date").between(F.lit(d.replace(day=1)), F.lit(d))
    return {
        "mtd_kpis": daily.mtd_kpis(p.fact, d),
        "mtd_by_centre": daily.mtd_by_centre(p.fact, d, p.cfg),
        "mtd_daily_revenue": daily.mtd_daily_revenue(p.fact, d),
        "mtd_cumulative": daily.mtd_cumulative(daily.mtd_slice(p.fact, d)).where(in_range),
        "mtd_moving_average": daily.mtd_moving_average(daily.mtd_slice(p.fact, d)).where(in_range),
    }


def quarterly_reports(p: PackInputs) -> dict[str, DataFrame]:
    q = revenue.quarterly_by_centre(p.fact)
    return {
        "quarterly_by_centre": q,
        "quarter_matrix": revenue.quarter_matrix(q),
        "quarterly_pnl": profitability.quarterly_pnl(p.fact, p.costs),
    }


def operational_reports(p: PackInputs) -> dict[str, DataFrame]:
    eff = profitability.centre_efficiency(profitability.centre_totals(p.fact), p.costs)
    return {
        "centre_efficiency": eff,
        "margin_bands": profitability.margin_bands(eff, p.cfg),
        "conversion_vs_target": services.conversion_vs_target(p.fact, p.tables.services, p.prices, p.cfg),
        "service_share_by_centre": services.service_share_by_centre(p.fact, p.tables.services, p.cfg),
    }


def _run(spark, data_dir, cfg, out_dir, job, build, days=None) -> DataFrame:
    cfg = cfg or DEFAULT_CONFIG
    out = out_dir or new_run_dir(spark, job)
    inputs = PackInputs(spark, Tables.from_dir(spark, data_dir), out, cfg, days)
    return write_reports(spark, build(inputs), out)


def executive_report_pack(spark, data_dir: str, cfg: ReportConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Executive page: headline figures, monthly revenue, centre P&L, service mix, insights."""
    return _run(spark, data_dir, cfg, out_dir, "executive_report_pack", executive_reports)


def day_report_pack(
    spark, data_dir: str, cfg: ReportConfig | None = None, out_dir: str | None = None, d: dt.date | None = None
) -> DataFrame:
    """Day page for one date; a date without facts writes three empty tables."""
    c = cfg or DEFAULT_CONFIG
    day = d or c.report_date
    return _run(
        spark, data_dir, c, out_dir, "day_report_pack", lambda p: day_reports(p, day),
        days=(day, day),
    )


def mtd_report_pack(
    spark, data_dir: str, cfg: ReportConfig | None = None, out_dir: str | None = None, d: dt.date | None = None
) -> DataFrame:
    """Month-to-date page for one date; an empty slice writes five empty tables."""
    c = cfg or DEFAULT_CONFIG
    day = d or c.report_date
    return _run(
        spark, data_dir, c, out_dir, "mtd_report_pack", lambda p: mtd_reports(p, day),
        days=(day.replace(day=1), day),
    )


def quarterly_report_pack(spark, data_dir: str, cfg: ReportConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Fiscal-year and quarter page: quarterly revenue by centre, matrix and P&L."""
    return _run(spark, data_dir, cfg, out_dir, "quarterly_report_pack", quarterly_reports)


def operational_report_pack(spark, data_dir: str, cfg: ReportConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Operational page: productivity ratios, margin bands, conversion, service shares."""
    return _run(spark, data_dir, cfg, out_dir, "operational_report_pack", operational_reports)


#: The column that adds up to the revenue of a report; key figures, bands and rates have none.
REVENUE_COLUMN = {
    "monthly_by_centre": "total_rev", "monthly_totals": "total_rev", "centre_pnl": "annual_rev", "day_by_centre": "total_rev",
    "quarterly_by_centre": "total_rev", "quarter_matrix": "total", "key_insights": None, "margin_bands": None, "conversion_vs_target": None,
}


def control_total(report: str, written: DataFrame) -> tuple[int, object]:
    """The rows of a written report and its revenue, without total rows."""
    column = REVENUE_COLUMN.get(report, "revenue")
    sold = F.lit(None) if column is None else F.col(column)
    if report == "quarterly_pnl":
        sold = F.when(F.col("period") != "FY Total", sold)
    total = F.lit(None) if column is None else F.coalesce(F.sum(sold), F.lit(0))
    return tuple(written.agg(F.count("*"), total.cast("decimal(38,2)")).first())


def dashboard_refresh(
    spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, out_dir: str | None = None,
    d: dt.date | None = None, stored: str | None = None,
) -> DataFrame:
    """Refresh every page: store the fact and the costs once and write all reports from them.

    Returns a row for each report with its page, rows and revenue, taken from the
    written table, so pages can be checked against each other. ``stored`` names the
    output folder of an earlier refresh, whose fact and costs serve another date.
    """
    c, out = cfg or DEFAULT_CONFIG, out_dir or new_run_dir(spark, "dashboard_refresh")
    day, tables = d or c.report_date, Tables.from_dir(spark, data_dir)
    if stored is None:
        stored = out
        store_fact(fact_ops.daily_fact(tables, c), f"{out}/_fact", c)
        fact_ops.centre_costs(tables.centres, tables.scenarios, c).write.parquet(f"{out}/_costs")
    inputs = PackInputs(spark, tables, out, c.with_(stored_fact=f"{stored}/_fact"))
    inputs.costs = spark.read.schema(inputs.costs.schema).parquet(f"{stored}/_costs")
    pages = {
        "executive": executive_reports(inputs), "day": day_reports(inputs, day), "mtd": mtd_reports(inputs, day),
        "quarterly": quarterly_reports(inputs), "operational": operational_reports(inputs),
    }
    rows = []
    for page, reports in pages.items():
        for name, report in reports.items():
            report.write.parquet(f"{out}/{name}")
            rows.append((page, name, *control_total(name, spark.read.schema(report.schema).parquet(f"{out}/{name}"))))
    return spark.createDataFrame(rows, "page string, report string, rows bigint, revenue decimal(38,2)")
