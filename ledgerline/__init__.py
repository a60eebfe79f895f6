"""Financial reporting for multi-site walk-in sales businesses, on Spark.

Raw visit and booking records become a daily fact table on a fiscal
calendar; a price and fixed-cost model turns it into profit and loss, service
mix, revenue trends, productivity ratios, conversion against target and
what-if scenarios. See README.md for the list of jobs.
"""

from ledgerline.config import DEFAULT_CONFIG, ReportConfig

__all__ = ["DEFAULT_CONFIG", "ReportConfig"]
