"""How far a mean may lie from the true one, found by resampling."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_ranges(rows: DataFrame, by: str, value: str, resamples: int = 1000, percent: float = 95.0, seed: int = 42) -> DataFrame:
    """``(by, lines, mean, low, high)``: the mean of an integer ``value`` per group and its confidence range.

    In a resample each line counts as often as a Poisson number with mean 1 says, which is drawing with replacement
    when lines are many.  The lines of a group that share a value count Poisson(number of lines) times together, so
    equal values are counted first and each distinct value is drawn for once, for all resamples.  The draws follow
    from the seed, the group and the value alone: files and partitions change nothing.  Rows without a group or value
    are left out.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for group, amount, lines in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                random = np.random.default_rng([seed, crc32(group.encode()), amount % 2**64])
                times = random.poisson(lines, resamples)
                total = totals.setdefault(group, np.zeros((2, resamples), np.int64))
                total[0] += times
                total[1] += times * amount
        for group, (times, amounts) in totals.items():
            yield pa.record_batch([pa.array([group] * resamples), pa.array(range(resamples), pa.int32()), pa.array(times), pa.array(amounts)],
                                  names=["group", "resample", "times", "amount"])

    counted = (rows.filter(F.col(by).isNotNull() & F.col(value).isNotNull())
               .groupBy(F.col(by).alias("group"), F.col(value).cast("long").alias("value")).agg(F.count(F.lit(1)).alias("lines")))
    means = (counted.mapInArrow(draw, "group string, resample int, times long, amount long")
             .groupBy("group", "resample").agg(F.try_divide(F.sum("amount"), F.sum("times")).alias("mean")))
    outside = (1 - percent / 100) / 2
    ranges = means.groupBy(F.col("group").alias("_g")).agg(
        F.percentile("mean", F.lit(outside)).alias("low"), F.percentile("mean", F.lit(1 - outside)).alias("high"))
    plain = counted.groupBy("group").agg(F.sum("lines").alias("lines"), (F.sum(F.col("value") * F.col("lines")) / F.sum("lines")).alias("mean"))
    # A group so small that no resample drew any of its lines has its mean as its range.
    return plain.join(ranges, F.col("group") == F.col("_g"), "left").select(
        F.col("group").alias(by), "lines", "mean", F.coalesce("low", "mean").alias("low"), F.coalesce("high", "mean").alias("high"))
