"""Shared expressions against direct definitions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stratum.functions.expressions import age_years, months_between_whole, ratio, yyyymmdd_to_date


def test_yyyymmdd_matches_text_parse(spark, sf_dir):
    sales = spark.read.parquet(f"{sf_dir}/crm_sales_details.parquet")
    edge = spark.createDataFrame([(v,) for v in [0, -20240101, 2024011, 20240230, 20240229, 20230229,
                                                   20241301, 20240100, 20241231, 10000101, 99991231,
                                                   100000101, None]], "v int")
    values = sales.select(F.col("sls_order_dt").alias("v")).union(
        sales.select("sls_ship_dt")).union(sales.select("sls_due_dt")).union(edge)
    text = F.col("v").cast("string")
    by_text = F.when((F.col("v") > 0) & (F.length(text) == 8), F.try_to_date(text, "yyyyMMdd"))
    diff = values.filter(~yyyymmdd_to_date("v").eqNullSafe(by_text))
    assert diff.count() == 0


def test_ratio_half_up_and_signs(spark):
    rows = [(Decimal("1"), Decimal("8")), (Decimal("-1"), Decimal("8")), (Decimal("5"), Decimal("0")),
            (Decimal("0"), Decimal("-3")), (Decimal("2"), Decimal("3")), (None, Decimal("1"))]
    df = spark.createDataFrame(rows, "a decimal(10,2), b decimal(10,2)")
    got = [r[0] for r in df.select(ratio("a", "b", 2)).collect()]
    assert got == [0.13, -0.13, None, 0.0, 0.67, None]
    assert str(df.select(ratio("a", "b", 2)).collect()[3][0]) == "0.0"


def test_ages_and_months(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2000, 2, 29), dt.date(2001, 3, 1)),
            (dt.date(2020, 1, 31), dt.date(2020, 2, 29)), (dt.date(2020, 1, 15), dt.date(2021, 1, 15))]
    df = spark.createDataFrame(rows, "a date, b date")
    out = [(r[0], r[1]) for r in df.select(age_years("a", "b"), months_between_whole("a", "b")).collect()]
    assert out == [(0, 11), (1, 12), (0, 0), (1, 12)]
