"""The range of next year's revenue and margin, simulated from each centre's daily results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import ReportConfig
from ledgerline.operators.scenarios import daily_scenario_revenue

TOGETHER = 128  # centres simulated at once


def working_days_by_month(fiscal_year: int, cfg: ReportConfig) -> dict[int, int]:
    """Working days of each calendar month of a fiscal year."""
    first, end = (dt.date(y, cfg.fiscal_start_month, 1) for y in (fiscal_year, fiscal_year + 1))
    days = (first + dt.timedelta(days=i) for i in range((end - first).days))
    return dict(Counter(d.month for d in days if d.weekday() in cfg.working_weekdays))


def margin_risk_simulation(
    fact: DataFrame, scenarios: DataFrame, scenario_rates: DataFrame, cfg: ReportConfig, seed: int = 42, years: int = 20_000
) -> DataFrame:
    """Expected revenue, its 5 % and 95 % quantiles and the chance of a green or red margin, per scenario and centre.

    Every working day of the coming fiscal year repeats one of the centre's
    days in the same month of the last one, drawn at random. With 20,000
    simulated years a chance is off by 0.01 at most once in 200 cases.

    What is drawn are places in the month's list of daily revenues, lowest first.
    Centres with equally many days in a month share these draws, so simulating
    a centre takes one product of its revenues with how often each place came up.
    """
    last = max(cfg.fiscal_years)
    ahead = working_days_by_month(last + 1, cfg)
    green, orange = cfg.green_gm_pct, cfg.orange_gm_pct

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        @cache
        def times_drawn(month: int, days: int) -> np.ndarray:
            """How often each of a month's days comes up, by day and simulated year."""
            drawn = np.random.default_rng([seed, month, days]).integers(0, days, (years, ahead[month]))
            cell = drawn + days * np.arange(years)[:, None]
            return np.bincount(cell.ravel(), minlength=years * days).reshape(years, days).T.astype(float)

        for rows in (batch[i : i + TOGETHER] for batch in batches for i in range(0, len(batch), TOGETHER)):
            total, expected = np.zeros((len(rows), years)), np.zeros(len(rows))
            for month, n in ahead.items():
                days = rows[f"month_{month}"]
                for k, same in days.groupby(days.str.len()):
                    if k:
                        revenue, at = np.stack(same.to_numpy()), rows.index.get_indexer(same.index)
                        total[at] += revenue @ times_drawn(month, int(k))
                        expected[at] += n * revenue.mean(axis=1)
            total = total.round(2)
            low, high = np.quantile(total, [0.05, 0.95], axis=1, method="inverted_cdf")
            cost = rows["annual_cost"].to_numpy(float)[:, None]  # not a number where the cost is unknown
            margin = np.divide((total - cost) * 100, total, out=np.full(total.shape, np.nan), where=total != 0)
            chances = {"chance_green": (margin >= green).mean(axis=1), "chance_red": 1 - (margin >= orange).mean(axis=1)}
            yield rows[["scenario_id", "ctr_id"]].assign(expected_rev=expected, rev_p05=low, rev_p95=high, **chances)

    # Dealt by centre before the scenarios repeat each day, the days are not moved again.
    of_year = fact.where(fact["fiscal_year"] == last).repartition("ctr_id")
    daily = daily_scenario_revenue(of_year, scenarios, scenario_rates, cfg)
    months = [F.array_sort(F.collect_list(F.when(F.col("month_num") == m, F.col("revenue")))).alias(f"month_{m}") for m in ahead]
    lists = daily.groupBy("scenario_id", "ctr_id").agg(F.max("annual_cost").alias("annual_cost"), *months)
    columns = "scenario_id string, ctr_id string, expected_rev double, rev_p05 double, rev_p95 double, chance_green double, chance_red double"
    return lists.mapInPandas(simulate, columns)
