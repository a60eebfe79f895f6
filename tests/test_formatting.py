"""Display strings at the unit boundaries, for both signs and for ties."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.functions.formatting import grouped_int, percent_text, rupees

RUPEES = {
    0: "₹0", 5: "₹5", 999: "₹999", -999: "₹-999", 999.5: "₹1,000",
    1_000: "₹1.0K", -1_000: "₹-1.0K", 1_250: "₹1.2K", 99_999: "₹100.0K",
    100_000: "₹1.00 L", -150_000: "₹-1.50 L", 112_500: "₹1.12 L", 9_999_999: "₹100.00 L",
    10_000_000: "₹1.00 Cr", -10_000_000: "₹-1.00 Cr", 12_345_678_901: "₹1234.57 Cr",
}


def render(spark, values, fn):
    df = spark.createDataFrame([(float(v),) for v in values], "v double").coalesce(1)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_rupees(spark):
    assert dict(zip(RUPEES, render(spark, RUPEES, rupees))) == RUPEES


def test_percent_and_whole_numbers(spark):
    assert render(spark, [0.25, 0.35, -0.04, -4250.68], percent_text) == ["0.2%", "0.3%", "-0.0%", "-4250.7%"]
    assert render(spark, [6, 1234], grouped_int) == ["6", "1,234"]


def test_nulls_stay_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    r = df.select(rupees(F.col("v")), percent_text(F.col("v")), grouped_int(F.col("v"))).collect()[0]
    assert list(r) == [None, None, None]
