"""Survival tables over spells of which some have not ended yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survival_table(spells: DataFrame, time: str, ended: Column) -> DataFrame:
    """``(time, at_risk, ended, unfinished, share_remaining)`` per length that occurs: the Kaplan-Meier estimate.

    A spell that has not ended counts as at risk up to its known length and drops out then.  ``time`` is a whole
    number of periods, so the ordered sums run over one row per length, however many spells there are.
    """
    lengths = spells.groupBy(time).agg(F.count_if(ended).alias("ended"), F.count_if(~ended).alias("unfinished"))
    longer = Window.orderBy(F.desc(time)).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = lengths.withColumn("at_risk", F.sum(F.col("ended") + F.col("unfinished")).over(longer))
    return at_risk.select(time, "at_risk", "ended", "unfinished",
                          F.product(1 - F.col("ended") / F.col("at_risk")).over(upto).alias("share_remaining"))
