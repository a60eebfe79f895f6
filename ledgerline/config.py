"""Report settings: fiscal calendar, services, scenario choice and thresholds.

Everything a report needs beyond its input tables lives in one frozen
dataclass, so a job is fully described by its tables plus a ``ReportConfig``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Service codes in report order. The daily fact holds one count column and one
# revenue column per code; the services table says which codes are sellable.
SERVICE_CODES: tuple[str, ...] = ("sa", "fl", "ff", "fh", "l1")

# The core service, priced at the full ticket size.
CORE_SERVICE = "sa"


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by the reports.

    fiscal_years: fiscal year Y runs from the first day of ``fiscal_start_month``
        in Y to the day before that date in Y+1.
    working_weekdays: weekday numbers counted as working days, Monday = 0.
    base_scenario: the scenario whose prices, rates and costs drive actuals.
    report_date: default date of the day and month-to-date reports.
    stored_fact: a daily fact written earlier; reports read it and leave visits
        and bookings alone. It must be current and have the same settings.
    """

    fiscal_years: tuple[int, ...] = (2024, 2025)
    fiscal_start_month: int = 4
    working_weekdays: tuple[int, ...] = (0, 1, 2, 3, 4, 5)
    services: tuple[str, ...] = SERVICE_CODES
    core_service: str = CORE_SERVICE
    base_scenario: str = "base"
    report_date: dt.date = dt.date(2025, 9, 15)
    stored_fact: str | None = None
    margin_target_pct: float = 30.0
    green_gm_pct: float = 95.0
    orange_gm_pct: float = 90.0

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)

    @property
    def first_day(self) -> dt.date:
        return dt.date(min(self.fiscal_years), self.fiscal_start_month, 1)

    @property
    def end_day(self) -> dt.date:
        """First day after the last fiscal year (exclusive bound)."""
        return dt.date(max(self.fiscal_years) + 1, self.fiscal_start_month, 1)


DEFAULT_CONFIG = ReportConfig()
