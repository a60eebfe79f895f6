"""Export views: report tables rendered as display strings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.functions.formatting import grouped_int, percent_text, rupees


def format_report(pnl: DataFrame) -> DataFrame:
    """The centre P&L as text: rupee amounts, margin percentage and staff count."""
    return pnl.select(
        "fiscal_year", "ctr_id", "centre",
        rupees(pnl["annual_rev"]).alias("revenue_txt"),
        rupees(pnl["annual_cost"]).alias("cost_txt"),
        rupees(pnl["gp"]).alias("gp_txt"),
        percent_text(pnl["gm"], 1).alias("gm_txt"),
        grouped_int(pnl["staff"]).alias("staff_txt"),
    )
