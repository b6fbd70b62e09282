"""Gap-free surrogate keys, running totals over whole tables and next-free business numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import reliable_checkpoint

# monotonically_increasing_id puts the partition index in the upper 31 bits and
# the row's position within the partition in the lower 33 bits.
_POSITION_BITS = 33


def surrogate_key(df: DataFrame, order: Sequence[Column | str], name: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n in ``order`` with no gaps, without a single-task window.

    ``row_number()`` over an unpartitioned window sends every row to one task.
    Instead the rows are range-partitioned on ``order`` and sorted within each
    partition; a row's key is its position in the partition plus the number of
    rows in all earlier partitions.  Only the per-partition counts (one row per
    partition) are combined on one task, and that table is broadcast back.

    ``order`` must be unique over the rows so that a rebuild gives each row the
    same key.  The ranged data is checkpointed so the counts and the rows come
    from the same materialised partitions, also after an executor is lost.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without a fixed count, adaptive execution merges adjacent ranges to its
    # advisory partition size; merged partitions stay contiguous in order.
    ranged = (df.repartitionByRange(*order_cols) if num_partitions is None
              else df.repartitionByRange(num_partitions, *order_cols))
    ranged = (ranged
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local_pos = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local_pos + 1).cast("long"))
            .drop("_part", "_pos", "_offset"))


def running_total(df: DataFrame, order: Sequence[Column | str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the row and all rows before it in ``order``.

    The rows are cut into ranges of ``order``.  Each range is summed on its own, and the totals of all earlier
    ranges, one row per range, are added.  ``order`` must be unique over the rows; NULL values count as 0.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = reliable_checkpoint(df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.sum(value).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(F.broadcast(offsets), "_part").withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before"))


def next_numbers(existing_max: Column, position: Column, prefix: str, digits: int) -> Column:
    """Business numbers ``prefix`` + (max + position), zero-padded to ``digits``."""
    value = (existing_max + position).cast("string")
    padded = F.when(F.length(value) >= digits, value).otherwise(F.lpad(value, digits, "0"))
    return F.concat(F.lit(prefix), padded)


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str,
                tie_keys: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """``rank()`` over the whole DataFrame in ``order``, without a single-task window.

    Rows get gap-free positions as in ``surrogate_key`` (with ``order`` made
    unique by the remaining columns it lists); a row's rank is the smallest
    position among the rows that tie with it on ``tie_keys``.  The tie groups
    are reduced by an aggregate, so even a very large tie group is combined
    map-side rather than sent to one task.
    """
    positioned = surrogate_key(df, order, "_position", num_partitions)
    firsts = positioned.groupBy(*tie_keys).agg(F.min("_position").alias(name))
    joined = positioned.join(firsts.withColumnsRenamed({k: f"_tie_{k}" for k in tie_keys}),
                             [F.col(k).eqNullSafe(F.col(f"_tie_{k}")) for k in tie_keys])
    return joined.drop("_position", *[f"_tie_{k}" for k in tie_keys])
