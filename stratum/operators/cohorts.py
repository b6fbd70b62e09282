"""Cohort operators: first appearance, periods since it, and retention shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import age_years, ratio


def with_first_seen(df: DataFrame, entity: str, start: str, out: str = "first_seen") -> DataFrame:
    """Add each entity's earliest ``start`` to all of its rows.

    A grouped minimum (combined map-side) joined back on the entity: unlike a
    window over the entity, the join's partitions can be split by adaptive
    execution when one entity holds a large share of the rows.
    """
    firsts = df.groupBy(F.col(entity).alias("_first_of")).agg(F.min(start).alias(out))
    return df.join(firsts, df[entity].eqNullSafe(F.col("_first_of"))).drop("_first_of")


def year_end_points(start: Column, end: Column) -> Column:
    """The 31 Decembers inside [start, end] as an array; empty if end is NULL or before start.

    The array has one element per calendar year the interval spans, so its size
    is bounded by the interval's length, never by the table.
    """
    years = F.sequence(F.year(start), F.year(end))
    ends = F.transform(years, lambda y: F.make_date(y, F.lit(12), F.lit(31)))
    inside = F.filter(ends, lambda d: (d >= start) & (d <= end))
    return F.when(end.isNotNull() & (end >= start), inside).otherwise(F.array().cast("array<date>"))


def year_end_periods(terms: DataFrame, entity: str, start: str, end: str, first: str,
                     keep: Sequence[str] = ()) -> DataFrame:
    """One row per (entity, 31 December inside one of its intervals) with the period.

    period = whole years (like an age) from the entity's first start to that
    31 December.  An interval with no 31 December inside - open, inverted or
    too short - yields period 0 instead, so it still counts the entity as
    present in its first period.
    """
    points = year_end_points(F.col(start), F.col(end))
    exploded = terms.select(entity, first, *keep, F.explode_outer(points).alias("_ye"))
    period = F.when(F.col("_ye").isNull(), F.lit(0)).otherwise(age_years(F.col(first), F.col("_ye")))
    return exploded.select(entity, *keep, period.cast("int").alias("period"))


def retention(periods: DataFrame, entity: str, cohort: Sequence[str] = (), digits: int = 4,
              factor: int = 1) -> DataFrame:
    """Distinct entities per cohort and period, the cohort size and the share retained.

    The cohort size is the count at the cohort's smallest period.  Counting
    distinct entities is planned as an aggregate on (cohort, period, entity)
    followed by a count, so a large cohort is spread over many tasks.
    """
    cohort = list(cohort)
    counted = periods.groupBy(*cohort, "period").agg(
        F.count_distinct(entity).alias("cohort_retained"))
    w = Window.partitionBy(*cohort) if cohort else Window.partitionBy()
    size = F.min_by("cohort_retained", "period").over(w)
    return counted.withColumn("cohort_size", size).withColumn(
        "pct_retained", ratio(F.col("cohort_retained"), F.col("cohort_size"), digits, factor=factor))
