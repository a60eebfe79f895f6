"""Ratio helpers with explicit zero-denominator rules.

Reports use two kinds of division:

* ``ratio``: null when the denominator is zero or null (an undefined ratio);
* ``ratio_or_zero``: 0 when the denominator is zero, for headline figures that
  must always show a number.

Both divide doubles, after converting exact decimal sums, so results do not
depend on decimal precision rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    n, d = as_double(num), as_double(den)
    return F.when(d != 0, n / d)


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    n, d = as_double(num), as_double(den)
    return F.when(d == 0, F.lit(0.0)).otherwise(n / d)


def pct(num: Column | str, den: Column | str) -> Column:
    """num ÷ den × 100, null on a zero or null denominator."""
    return ratio(num, den) * 100


def margin_pct(gp: Column | str, revenue: Column | str) -> Column:
    """Gross margin in percent, null when revenue is zero or a term is null."""
    return pct(gp, revenue)


def margin_pct_or_zero(gp: Column | str, revenue: Column | str) -> Column:
    return ratio_or_zero(gp, revenue) * 100


def cents(amount: Column) -> Column:
    """Round an amount half up to cents and widen it to DECIMAL(38,2)."""
    return F.round(amount, 2).cast("decimal(38,2)")


def round_half_even(x: Column, digits: int = 0) -> Column:
    """Round a double half to even on its binary value scaled by 10**digits."""
    scale = 10.0**digits
    return F.rint(x * scale) / scale
