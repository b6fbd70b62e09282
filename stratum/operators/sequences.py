"""Order-dependent sequence operators: runs, islands, streaks and patterns.

Spark rows have no order of their own, so every operator takes an explicit
ordering and a partitioning entity; each entity's rows are ordered inside its
window partition and never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def run_ids(df: DataFrame, by: Sequence[str], order: Sequence, value: str,
            out: str = "_run") -> DataFrame:
    """Number maximal runs of equal ``value`` within each ``by`` group.

    NULL equals NULL here.  A run starts where the value differs (null-safely)
    from the previous row's; the running count of starts is the run id.
    """
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    prev = F.lag(value).over(w)
    first = F.row_number().over(w) == 1
    start = F.when(first | ~F.col(value).eqNullSafe(prev), 1).otherwise(0)
    with_start = df.withColumn("_start", start)
    return with_start.withColumn(
        out, F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_start")


def break_ids(df: DataFrame, by: Sequence[str], order: Sequence, continues: Column,
              out: str = "_chain") -> DataFrame:
    """Number maximal chains of rows where each row ``continues`` the one before.

    ``continues`` may use ``lag`` over the same ordering; a row that does not
    continue starts a new chain.
    """
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    with_start = df.withColumn("_start", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
    return with_start.withColumn(
        out, F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_start")


def sandwiches(df: DataFrame, by: Sequence[str], order: Sequence, value: str,
               keep: Sequence[str] = ()) -> DataFrame:
    """Positions where three consecutive values are a, b, a with a, b not NULL and b != a.

    Returns the first value, the middle value and the ``keep`` columns of the
    middle row.
    """
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    a, b, c = F.col(value), F.lead(value, 1).over(w), F.lead(value, 2).over(w)
    picked = df.select(*by, a.alias("_a"), b.alias("_b"), c.alias("_c"),
                       *[F.lead(k, 1).over(w).alias(k) for k in keep])
    return picked.filter(F.col("_a").isNotNull() & F.col("_b").isNotNull()
                         & (F.col("_b") != F.col("_a")) & (F.col("_c") == F.col("_a")))


def chunked_runs(df: DataFrame, entity: str, chunk: str, order: Sequence[str], value: str,
                 least: int = 1) -> DataFrame:
    """Maximal runs of at least ``least`` equal ``value`` (NULL equal to NULL) in each entity's ordered rows.

    Returns ``entity, value, _first, _last, run_length`` with ``_first`` and
    ``_last`` the structs of ``order`` columns of the run's first and last row.

    One entity may hold a large share of all rows, so its rows are cut into
    chunks by ``chunk``, a column that never decreases along ``order`` (for
    example the order date).  Runs are found inside each (entity, chunk), a
    window partition of bounded size.  Each chunk is then summarised by one row
    (its first and last value and run count); a window over those summaries
    decides which border runs continue across chunks and gives every local
    run its global run number, and the pieces of a run are combined by an
    aggregate.  Runs that end within their chunk and are too short are left out before that.
    """
    local = run_ids(df, [entity, chunk], order, value, out="_lr")
    pieces = local.groupBy(entity, chunk, "_lr").agg(
        F.first(value).alias(value), F.min(F.struct(*order)).alias("_first"),
        F.max(F.struct(*order)).alias("_last"), F.count(F.lit(1)).alias("_n"))
    summary = pieces.groupBy(entity, chunk).agg(
        F.count(F.lit(1)).alias("_runs"),
        F.min_by(F.struct(F.col(value).alias("_v")), "_lr").alias("_head"),
        F.max_by(F.struct(F.col(value).alias("_v")), "_lr").alias("_tail"))
    w = Window.partitionBy(entity).orderBy(chunk)
    joins_prev = F.when(F.lag("_tail").over(w).isNull(), F.lit(0)).when(
        F.col("_head._v").eqNullSafe(F.lag("_tail").over(w)["_v"]), F.lit(1)).otherwise(F.lit(0))
    marked = summary.withColumn("_m", joins_prev)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = marked.select(
        entity, chunk,
        (F.coalesce(F.sum("_runs").over(before), F.lit(0)) - F.sum("_m").over(upto)).alias("_offset"),
        (F.col("_m") == 1).alias("_from_prev"), (F.lead("_m", 1, 0).over(w) == 1).alias("_to_next"), "_runs")
    goes_on = (F.col("_from_prev") & (F.col("_lr") == 1)) | (F.col("_to_next") & (F.col("_lr") == F.col("_runs")))
    numbered = (pieces.join(offsets, [entity, chunk]).filter(goes_on | (F.col("_n") >= least))
                .withColumn("_run", F.col("_offset") + F.col("_lr")))
    return numbered.groupBy(entity, "_run").agg(
        F.first(value).alias(value), F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum("_n").alias("run_length")).filter(F.col("run_length") >= least).drop("_run")
