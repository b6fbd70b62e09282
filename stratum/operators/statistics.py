"""Exact order statistics computed without holding a group in one buffer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median_by(df: DataFrame, by: str, value: str, out: str) -> DataFrame:
    """Exact median of ``value`` per ``by`` group: ``(by, lines, out)``.

    Values are first counted per (group, value) - an aggregate Spark combines
    map-side - so the ordered window only walks each group's distinct values
    with running counts, and picks the one or two middle values.  A group of a
    billion lines with a few thousand distinct amounts is a few thousand rows.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(by).orderBy(value)
    running = counted.select(
        by, value, "_c",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_c").over(Window.partitionBy(by)).alias("_n"))
    lo_pos = F.floor((F.col("_n") + 1) / 2)
    hi_pos = F.floor(F.col("_n") / 2) + 1

    def covers(pos):
        return (F.col("_upto") - F.col("_c") < pos) & (F.col("_upto") >= pos)

    picked = running.groupBy(by).agg(
        F.first("_n").alias("lines"),
        F.max(F.when(covers(lo_pos), F.col(value))).alias("_lo"),
        F.max(F.when(covers(hi_pos), F.col(value))).alias("_hi"))
    mid = (F.col("_lo").cast("decimal(38,6)") + F.col("_hi").cast("decimal(38,6)")) / 2
    return picked.select(by, "lines", mid.alias(out))
