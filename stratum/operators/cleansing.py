"""Warehouse cleansing operators: de-duplication, version end dates, repairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_latest(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``key``: the first by ``order``.

    ``order`` should end with enough columns to make the choice unique, so the
    same input always keeps the same row.  Spark plans ``row_number() == 1`` as
    a window group limit, which trims each key to its first row before and after
    the shuffle instead of sorting every version.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_pick", F.row_number().over(w))
            .filter(F.col("_pick") == 1)
            .drop("_pick"))


def next_start_end_dates(df: DataFrame, key: str, start: str, tiebreak: str,
                         out: str) -> DataFrame:
    """Type-2 validity: each version ends the day before the next version starts.

    Versions of one ``key`` are ordered by ``start`` then ``tiebreak``; the last
    version stays open (NULL end).
    """
    w = Window.partitionBy(key).orderBy(F.col(start), F.col(tiebreak))
    return df.withColumn(out, F.date_sub(F.lead(F.col(start)).over(w), 1))


def repair_sales_and_price(sales: Column, quantity: Column, price: Column) -> tuple[Column, Column]:
    """Repair a sales figure and a unit price from each other, reading raw values only.

    Sales that are missing, not positive or not quantity x |price| become
    quantity x |price|.  A positive figure stays where quantity or price is missing: there is nothing
    that it differs from.  A missing or non-positive price becomes sales / quantity,
    rounded half away from zero.
    """
    expected = F.try_multiply(quantity, F.abs(price))
    bad_sales = sales.isNull() | (sales <= 0) | F.coalesce(sales != expected, F.lit(False))
    fixed_sales = F.when(bad_sales, expected).otherwise(sales)
    derived_price = F.round(
        F.try_divide(sales.cast("decimal(20,0)"), quantity.cast("decimal(20,0)")), 0
    ).cast("int")
    fixed_price = F.when(price.isNull() | (price <= 0), derived_price).otherwise(price)
    return fixed_sales.cast("int"), fixed_price


def keep_one_per_key(df: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """One row per ``key`` where the source may repeat a key with different values.

    Picks the greatest ``value_cols`` tuple as one whole row.  This is a plain
    aggregate, so Spark combines rows map-side before the shuffle.
    """
    picked = F.max(F.struct(*[F.col(c) for c in value_cols])).alias("_row")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_row.{c}").alias(c) for c in value_cols])
