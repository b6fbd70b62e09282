"""Joins between dated rows and versions that are valid from a date on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_valid_version(rows: DataFrame, key: str, at: str, versions: DataFrame, version_key: str, since: str,
                       order: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Add the ``keep`` columns of the version of ``key`` that was valid on the date ``at``.

    That is the version with the latest ``since`` not after ``at``; of several from the same day, the last in
    ``order``.  Every row stays once, with NULLs if its key had no version yet or its date is NULL.

    Each version becomes the span of days up to the next one, so a row meets at most one.  Spans are listed once per
    calendar month between the first and last date of ``rows``, and the join is on key and month: the rows of one
    very common key are spread over as many tasks as there are months.  The list is many times as long as ``versions``,
    so it is never broadcast.
    """
    following = F.lead(since).over(Window.partitionBy(version_key).orderBy(since, *order))
    spans = versions.filter(F.col(since).isNotNull()).select(
        F.col(version_key).alias("_key"), F.to_date(since).alias("_from"), F.to_date(following).alias("_until"),
        F.struct(*keep).alias("_version"))
    first, last = (rows.select(F.to_date(f(at))).scalar() for f in (F.min, F.max))
    months = F.sequence(F.trunc(F.greatest("_from", first), "month"),
                        F.trunc(F.least(F.coalesce(F.date_sub("_until", 1), last), last), "month"), F.expr("INTERVAL 1 MONTH"))
    used = (F.col("_from") <= last) & (F.coalesce(F.col("_until"), F.date_add(last, 1)) > F.greatest("_from", first))
    listed = spans.filter(used).withColumn("_month", F.explode(months)).hint("merge")
    valid = ((rows[key] == F.col("_key")) & (F.trunc(rows[at], "month") == F.col("_month")) & (rows[at] >= F.col("_from"))
             & (F.col("_until").isNull() | (rows[at] < F.col("_until"))))
    return rows.join(listed, valid, "left").select(*[rows[c] for c in rows.columns], *[F.col(f"_version.{c}") for c in keep])
