"""Report jobs: read a dataset folder, build the fact and costs, return a report.

Every function here takes ``(spark, data_dir)`` plus optional parameters and
returns a lazy DataFrame; nothing runs until the caller acts on it. The
dataset folder holds one Parquet table per raw input (``centres.parquet``,
``visits.parquet``, ...).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.config import DEFAULT_CONFIG, ReportConfig
from ledgerline.operators import (
    bookings,
    changes,
    daily,
    display,
    models,
    outlook,
    profitability,
    quality,
    revenue,
    risk,
    scenarios,
    services,
    timeline,
    visitors,
)
from ledgerline.operators import fact as fact_ops
from ledgerline.operators.calendar import centre_day_grid as _grid
from ledgerline.operators.calendar import fiscal_periods as _fiscal_periods
from ledgerline.plans.packs import stored_or_built_fact
from ledgerline.sources.tables import Tables


class Dataset:
    """Raw tables of one folder plus the shared derived plans (fact, costs)."""

    def __init__(
        self, spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
        days: tuple[dt.date, dt.date] | None = None,
    ):
        self.spark = spark
        self.cfg = cfg
        self.days = days
        self.tables = Tables.from_dir(spark, data_dir)
        self._fact: DataFrame | None = None
        self._costs: DataFrame | None = None

    @property
    def fact(self) -> DataFrame:
        if self._fact is None:
            self._fact = stored_or_built_fact(self.tables, self.cfg, self.days)
        return self._fact

    @property
    def costs(self) -> DataFrame:
        if self._costs is None:
            self._costs = fact_ops.centre_costs(self.tables.centres, self.tables.scenarios, self.cfg)
        return self._costs

    @property
    def prices(self) -> DataFrame:
        return fact_ops.unit_prices(self.tables.scenarios, self.tables.scenario_rates)


def _ds(spark: SparkSession, data_dir: str, cfg: ReportConfig | None) -> Dataset:
    return Dataset(spark, data_dir, cfg or DEFAULT_CONFIG)


def _day_ds(spark: SparkSession, data_dir: str, cfg: ReportConfig | None, d: dt.date | None) -> tuple[Dataset, dt.date]:
    """A dataset whose fact covers only report date ``d``."""
    c = cfg or DEFAULT_CONFIG
    day = d or c.report_date
    return Dataset(spark, data_dir, c, (day, day)), day


def _mtd_ds(spark: SparkSession, data_dir: str, cfg: ReportConfig | None, d: dt.date | None) -> tuple[Dataset, dt.date]:
    """A dataset whose fact covers the first of ``d``'s month through ``d``."""
    c = cfg or DEFAULT_CONFIG
    day = d or c.report_date
    return Dataset(spark, data_dir, c, (day.replace(day=1), day)), day


# ---------------------------------------------------------------- calendar


def centre_day_grid(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return _grid(d.tables.centres, d.cfg)


def fiscal_periods(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return _fiscal_periods(d.tables.visits.select("visited_at"), d.cfg)


# ---------------------------------------------------------------- fact and costs


def daily_fact(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return _ds(spark, data_dir, cfg).fact


def centre_costs(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return _ds(spark, data_dir, cfg).costs


def fact_service_long(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return fact_ops.fact_service_long(d.fact, d.tables.services, d.cfg)


def price_services(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return scenarios.price_services(d.fact, d.tables.scenarios, d.tables.scenario_rates, d.cfg)


# ---------------------------------------------------------------- profit and loss


def centre_pnl(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    """Annual profit and loss per centre: the flagship report."""
    d = _ds(spark, data_dir, cfg)
    return profitability.centre_pnl(d.fact, d.costs)


def executive_kpis(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return profitability.executive_kpis(d.fact, d.costs, d.cfg)


def quarterly_pnl(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return profitability.quarterly_pnl(d.fact, d.costs)


def centre_totals(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return profitability.centre_totals(_ds(spark, data_dir, cfg).fact)


def centre_efficiency(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return profitability.centre_efficiency(profitability.centre_totals(d.fact), d.costs)


def margin_bands(
    spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None,
    green: float | None = None, orange: float | None = None,
) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    eff = profitability.centre_efficiency(profitability.centre_totals(d.fact), d.costs)
    return profitability.margin_bands(eff, d.cfg, green, orange)


def service_pnl(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return profitability.service_pnl(d.fact, d.costs, d.tables.services, d.cfg)


def key_insights(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    pnl = profitability.centre_pnl(d.fact, d.costs)
    mix = services.service_mix(d.fact, d.tables.services, d.cfg)
    return profitability.key_insights(pnl, mix, d.cfg)


def state_centre_ranking(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return profitability.state_centre_ranking(profitability.centre_totals(d.fact), d.tables.centres)


def state_pnl_rollup(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return profitability.state_pnl_rollup(profitability.centre_pnl(d.fact, d.costs), d.tables.centres)


def fiscal_year_comparison(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return profitability.fiscal_year_comparison(profitability.centre_totals(d.fact), d.cfg)


def break_even_ticket_size(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return profitability.break_even_ticket_size(d.fact, d.costs, d.prices, d.cfg)


# ---------------------------------------------------------------- revenue


def monthly_by_centre(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return revenue.monthly_by_centre(_ds(spark, data_dir, cfg).fact)


def monthly_totals(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return revenue.monthly_totals(_ds(spark, data_dir, cfg).fact)


def centre_monthly_series(
    spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, ctr_id: str = "C0000001"
) -> DataFrame:
    return revenue.centre_monthly_series(revenue.monthly_by_centre(_ds(spark, data_dir, cfg).fact), ctr_id)


def monthly_revenue_growth(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return revenue.monthly_revenue_growth(revenue.monthly_totals(_ds(spark, data_dir, cfg).fact))


def quarterly_by_centre(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return revenue.quarterly_by_centre(_ds(spark, data_dir, cfg).fact)


def quarter_matrix(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return revenue.quarter_matrix(revenue.quarterly_by_centre(_ds(spark, data_dir, cfg).fact))


def monthly_service_mix(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return revenue.monthly_service_mix(d.fact, d.tables.services, d.cfg)


# ---------------------------------------------------------------- services


def service_mix(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return services.service_mix(d.fact, d.tables.services, d.cfg)


def service_share_by_centre(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return services.service_share_by_centre(d.fact, d.tables.services, d.cfg)


def conversion_vs_target(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return services.conversion_vs_target(d.fact, d.tables.services, d.prices, d.cfg)


def conversion_vs_target_by_centre(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return services.conversion_vs_target_by_centre(d.fact, d.tables.services, d.prices, d.cfg)


# ---------------------------------------------------------------- day and month to date


def _date(cfg: ReportConfig, d: dt.date | None) -> dt.date:
    return d or cfg.report_date


def day_slice(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, d: dt.date | None = None) -> DataFrame:
    ds, day = _day_ds(spark, data_dir, cfg, d)
    return daily.day_slice(ds.fact, day)


def mtd_slice(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, d: dt.date | None = None) -> DataFrame:
    ds, day = _mtd_ds(spark, data_dir, cfg, d)
    return daily.mtd_slice(ds.fact, day)


def day_kpis(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, d: dt.date | None = None) -> DataFrame:
    ds, day = _day_ds(spark, data_dir, cfg, d)
    return daily.day_kpis(ds.fact, day, ds.cfg)


def day_by_centre(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, d: dt.date | None = None) -> DataFrame:
    ds, day = _day_ds(spark, data_dir, cfg, d)
    return daily.day_by_centre(ds.fact, day, ds.cfg)


def day_by_service(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, d: dt.date | None = None) -> DataFrame:
    ds, day = _day_ds(spark, data_dir, cfg, d)
    return daily.day_by_service(ds.fact, day, ds.tables.services, ds.cfg)


def mtd_kpis(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, d: dt.date | None = None) -> DataFrame:
    ds, day = _mtd_ds(spark, data_dir, cfg, d)
    return daily.mtd_kpis(ds.fact, day)


def mtd_by_centre(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, d: dt.date | None = None) -> DataFrame:
    ds, day = _mtd_ds(spark, data_dir, cfg, d)
    return daily.mtd_by_centre(ds.fact, day, ds.cfg)


def mtd_daily_revenue(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, d: dt.date | None = None) -> DataFrame:
    ds, day = _mtd_ds(spark, data_dir, cfg, d)
    return daily.mtd_daily_revenue(ds.fact, day)


def mtd_cumulative(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return daily.mtd_cumulative(_ds(spark, data_dir, cfg).fact)


def mtd_moving_average(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return daily.mtd_moving_average(_ds(spark, data_dir, cfg).fact)


def centre_mtd_cumulative(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return daily.centre_mtd_cumulative(_ds(spark, data_dir, cfg).fact)


def date_coverage(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return daily.date_coverage(d.fact, d.cfg)


def top_days_by_centre(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return daily.top_days_by_centre(_ds(spark, data_dir, cfg).fact)


def revenue_anomaly_days(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return daily.revenue_anomaly_days(_ds(spark, data_dir, cfg).fact)


def idle_centre_days(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return daily.idle_centre_days(d.fact, d.cfg)


def approx_daily_revenue_quantiles(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return daily.approx_daily_revenue_quantiles(_ds(spark, data_dir, cfg).fact)


# ---------------------------------------------------------------- scenarios


def scenario_pnl(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return scenarios.scenario_pnl(d.fact, d.tables.scenarios, d.tables.scenario_rates, d.cfg)


def scenario_comparison(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    pnl = scenarios.scenario_pnl(d.fact, d.tables.scenarios, d.tables.scenario_rates, d.cfg)
    return scenarios.scenario_comparison(pnl, d.cfg)


def expected_conversions(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, factor: float = 1.0) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return scenarios.expected_conversions(d.fact, d.tables.services, d.tables.scenario_rates, d.cfg, factor)


def margin_goal_seek(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return scenarios.margin_goal_seek(d.fact, d.costs, d.tables.scenarios, d.tables.scenario_rates, d.cfg)


# ---------------------------------------------------------------- visits and bookings


def repeat_visitor_rate(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return visitors.repeat_visitor_rate(d.tables.visits, d.tables.centres, d.cfg)


def approx_distinct_visitors(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return visitors.approx_distinct_visitors(d.tables.visits, d.tables.centres, d.cfg)


def visitor_cohorts(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return visitors.visitor_cohorts(d.tables.visits, d.tables.centres, d.cfg)


def footfall_by_hour(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return visitors.footfall_by_hour(spark, d.tables.visits, d.tables.centres, d.cfg)


def visit_lateness(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return visitors.visit_lateness(d.tables.visits, d.tables.centres)


def late_restatements(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return visitors.late_restatements(d.tables.visits, d.tables.centres, d.cfg)


def visit_conversion_funnel(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    t = d.tables
    return visitors.visit_conversion_funnel(t.visits, t.conversions, t.centres, t.services, d.cfg)


def cancellation_by_service(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return bookings.cancellation_by_service(d.tables.conversions, d.tables.services, d.cfg)


def booking_lag_by_service(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    t = d.tables
    return bookings.booking_lag_by_service(t.visits, t.conversions, t.centres, t.services, d.cfg)


def unlinked_bookings(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    t = d.tables
    return bookings.unlinked_bookings(t.visits, t.conversions, t.centres, t.services, d.cfg)


# ---------------------------------------------------------------- data quality and export


def rejected_rows_summary(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    t = _ds(spark, data_dir, cfg).tables
    return quality.rejected_rows_summary(spark, t.visits, t.conversions, t.centres, t.services)


def centres_validate(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    return quality.centres_validate(_ds(spark, data_dir, cfg).tables.centres)


def format_report(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return display.format_report(profitability.centre_pnl(d.fact, d.costs))


# ---------------------------------------------------------------- models


def walk_in_forecast(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, horizon_days: int = 28) -> DataFrame:
    """Daily walk-ins per centre for the four weeks after the data ends."""
    d = _ds(spark, data_dir, cfg)
    return models.walk_in_forecast(d.fact, d.cfg, horizon_days)


def booking_propensity(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    """Probability of a core-service booking for every counted visit."""
    d = _ds(spark, data_dir, cfg)
    t = d.tables
    return models.booking_propensity(t.visits, t.conversions, t.centres, t.services, d.cfg)


def centre_segments(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, k: int = 4) -> DataFrame:
    """k-means segments of centre performance profiles."""
    d = _ds(spark, data_dir, cfg)
    return models.centre_segments(d.fact, d.cfg, k)


def visit_conversion_funnel_by_service(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    t = d.tables
    return visitors.visit_conversion_funnel_by_service(t.visits, t.conversions, t.centres, t.services, d.cfg)


def centre_cost_sensitivity(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return profitability.centre_cost_sensitivity(profitability.centre_pnl(d.fact, d.costs), d.costs)


def scenario_break_even(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return scenarios.scenario_break_even(d.fact, d.tables.scenarios, d.tables.scenario_rates, d.cfg)


def service_cross_sell(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    t = d.tables
    return visitors.service_cross_sell(t.visits, t.conversions, t.centres, t.services, d.cfg)


def revenue_change_drivers(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    return changes.revenue_change_drivers(d.fact, d.cfg)


def month_close_restatement(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    d = _ds(spark, data_dir, cfg)
    t = d.tables
    return changes.month_close_restatement(t.conversions, t.centres, t.services, fact_ops.base_prices(t, d.cfg), d.cfg)


def dated_plan_pnl(
    spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, plans: timeline.Timeline = timeline.DEFAULT_TIMELINE
) -> DataFrame:
    """Monthly profit and loss under the plan in force on each day."""
    d = _ds(spark, data_dir, cfg)
    return timeline.dated_plan_pnl(d.fact, d.tables.scenarios, d.tables.scenario_rates, d.cfg, plans)


def cancellation_provision(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, d: dt.date | None = None) -> DataFrame:
    """Revenue booked up to ``d`` that later cancellations will take."""
    ds = _ds(spark, data_dir, cfg)
    t = ds.tables
    return outlook.cancellation_provision(t.conversions, t.centres, t.services, fact_ops.base_prices(t, ds.cfg), ds.cfg, d)


def fiscal_year_outlook(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, d: dt.date | None = None) -> DataFrame:
    """Projected revenue and margin of the fiscal year, as seen at the end of ``d``."""
    ds = _ds(spark, data_dir, cfg)
    return outlook.fiscal_year_outlook(ds.tables, ds.costs, ds.cfg, d)


def margin_risk_simulation(spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, seed: int = 42) -> DataFrame:
    """Range of next year's revenue and margin per scenario and centre."""
    d = _ds(spark, data_dir, cfg)
    return risk.margin_risk_simulation(d.fact, d.tables.scenarios, d.tables.scenario_rates, d.cfg, seed)
