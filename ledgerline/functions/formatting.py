"""Display-string expressions for report export.

Amounts are shown in rupees with crore (10^7), lakh (10^5) and thousand units,
chosen on the absolute value before rounding, so 99,999 shows as '₹100.0K'.
Rounding follows ``format_number``, which rounds the double's exact binary
value half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "₹"


def _plain(x: Column, decimals: int) -> Column:
    """x with a fixed number of decimals and no thousands separators."""
    return F.regexp_replace(F.format_number(x, decimals), ",", "")


def rupees(v: Column) -> Column:
    """'₹1.23 Cr', '₹1.23 L', '₹1.2K' or '₹999'; the sign follows '₹'."""
    d = v.cast("double")
    a = F.abs(d)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(a >= 1e7, F.concat(F.lit(RUPEE), _plain(d / 1e7, 2), F.lit(" Cr")))
        .when(a >= 1e5, F.concat(F.lit(RUPEE), _plain(d / 1e5, 2), F.lit(" L")))
        .when(a >= 1e3, F.concat(F.lit(RUPEE), _plain(d / 1e3, 1), F.lit("K")))
        .otherwise(F.concat(F.lit(RUPEE), F.format_number(d, 0)))
    )


def percent_text(v: Column, decimals: int = 1) -> Column:
    """A value already in percent, to fixed decimals, plus '%'."""
    return F.when(v.isNotNull(), F.concat(_plain(v.cast("double"), decimals), F.lit("%")))


def grouped_int(v: Column) -> Column:
    """Whole number with comma thousands separators."""
    return F.when(v.isNotNull(), F.format_number(v.cast("long"), 0))
