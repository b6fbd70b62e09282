"""Row-level changes to stored tables, written as new table versions.

UPDATE, DELETE and key changes become DataFrame expressions over the whole
table; the result is written as a new version and swapped in by
``TableStore.replace``.  Conditions follow SQL: a row whose condition is NULL
is neither deleted nor archived.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.keys import next_numbers, surrogate_key


def split_by(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """(rows where ``condition`` is true, all other rows, NULL included)."""
    hit = F.coalesce(condition, F.lit(False))
    return df.filter(hit), df.filter(~hit)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """The table without the rows where ``condition`` is true."""
    return split_by(df, condition)[1]


def set_where(df: DataFrame, condition: Column, values: Mapping[str, Column]) -> DataFrame:
    """Set columns to expressions over the old row where ``condition`` is true; NULL counts as false."""
    return df.select(*[F.when(condition, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
                       for c in df.columns])


def version_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of two versions of a table has: ``change`` ('removed' or 'added') and the row.

    A row that stands m times in one version and n times in the other comes |m - n| times.  NULL equals NULL.
    """
    columns = old.columns
    both = old.withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1)))
    changed = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).filter("_n != 0")
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_n")))
    return changed.withColumn("_copy", times).select(F.when(F.col("_n") < 0, "removed").otherwise("added").alias("change"), *columns)


def update_from_lookup(df: DataFrame, lookup: DataFrame, key: str, column: str,
                       new_value: str) -> DataFrame:
    """Set ``column`` from ``lookup.new_value`` where the key matches and the value is not NULL.

    ``lookup`` must hold one row per key.  Adds ``changed``: true when the
    value differs from before, a NULL before counting as different.
    """
    lk = lookup.filter(F.col(new_value).isNotNull()).select(
        F.col(key).alias("_lk"), F.col(new_value).alias("_new"))
    joined = df.join(lk, df[key] == F.col("_lk"), "left")
    updated = F.coalesce(F.col("_new"), F.col(column))
    changed = ~updated.eqNullSafe(F.col(column))
    return joined.select(*[updated.alias(c) if c == column else F.col(c) for c in df.columns],
                         changed.alias("changed"))


def remap_keys(df: DataFrame, key: str, key_map: DataFrame) -> DataFrame:
    """Replace ``key`` through a (old_id, new_id) map where it matches; others stay."""
    m = key_map.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    joined = df.join(m, df[key] == F.col("_old"), "left")
    return joined.select(*[F.coalesce("_new", F.col(c)).cast(df.schema[c].dataType).alias(c)
                           if c == key else F.col(c) for c in df.columns])


def referenced_keys(keys: DataFrame, key: str, children: DataFrame, child_key: str) -> DataFrame:
    """The keys of ``keys`` that some child row still refers to."""
    refs = children.select(F.col(child_key).alias("_ref")).filter(F.col("_ref").isNotNull())
    return keys.join(refs, keys[key] == refs["_ref"], "left_semi")


def number_new_orders(existing: DataFrame, batch: DataFrame, number_col: str, batch_key: str,
                      prefix: str = "SO", digits: int = 9) -> DataFrame:
    """Give each new order the next free number and pass it to its lines.

    The largest numeric part of the existing numbers is a scalar subquery;
    the batch's orders get gap-free positions in batch-key order with the
    distributed ``surrogate_key`` (no single-task window), and the lines take
    their order's number through a join on the batch key.
    """
    numeric = F.regexp_extract(F.col(number_col), f"^{prefix}([0-9]+)$", 1)
    top = existing.select(F.max(F.when(numeric != "", numeric.cast("decimal(38,0)")))).scalar()
    orders = batch.select(batch_key).distinct()
    positioned = surrogate_key(orders, [batch_key], "_position")
    numbered = positioned.select(
        batch_key, next_numbers(F.coalesce(top, F.lit(0)).cast("decimal(38,0)"),
                                F.col("_position"), prefix, digits).alias("_number"))
    lines = batch.join(numbered, batch_key)
    return lines.select(*[F.col("_number").alias(c) if c == number_col else F.col(c)
                          for c in existing.columns])


def not_in(df: DataFrame, column: str, values: DataFrame, value_column: str) -> DataFrame:
    """Rows whose ``column`` is NOT IN ``values`` with SQL's three-valued logic.

    Against an empty list every row qualifies.  Otherwise one NULL among the
    values makes the condition unknown for every row, so no row qualifies, and
    a NULL in ``column`` never qualifies.  Written as a ``left_anti`` join plus
    one scalar subquery that counts the values and their NULLs.
    """
    stats = values.select(F.struct(F.count(F.lit(1)).alias("n"),
                                   F.count_if(F.col(value_column).isNull()).alias("nulls"))).scalar()
    vals = values.select(F.col(value_column).alias("_v")).filter(F.col("_v").isNotNull())
    kept = df.join(vals, F.col(column) == F.col("_v"), "left_anti")
    return kept.filter((stats["n"] == 0) | (F.col(column).isNotNull() & (stats["nulls"] == 0)))
