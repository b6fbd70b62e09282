"""Application events: their properties, and what users do after a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.documents import json_column_to_rows
from stratum.sources.tables import read_table

# Declared shape of an event's properties.
EVENT_PROPERTIES = "k int"


def event_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event with its JSON properties as typed columns."""
    events = read_table(spark, tables_dir, "events")
    rows = json_column_to_rows(events, "props", EVENT_PROPERTIES, ["event_id", "user_id", "event_type"])
    return rows.select("event_id", "user_id", "event_type", F.col("k").alias("prop_k"))


def purchase_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase: the ends of its follow-up window (29 hours) and warranty (27 months), and the events in the window.

    Events are counted per user and two-day span.  Each event also joins the span before its own, which a
    window from there may reach into, so that a very active user is spread over many tasks.
    """
    events = (read_table(spark, tables_dir, "events").distinct()
              .withColumn("ts", F.col("ts").cast("timestamp_ntz")))
    span = F.floor(F.unix_date(F.to_date("ts")) / 2)
    placed = events.filter("user_id IS NOT NULL AND ts IS NOT NULL").select(
        "event_id", "user_id", "ts", "event_type", F.posexplode(F.array(span, span - 1)).alias("copy", "span"))
    counted = placed.withColumn("events_in_window", F.expr("""
        count(1) OVER (PARTITION BY user_id, span ORDER BY ts
                       RANGE BETWEEN INTERVAL '0 00:00:00.000001' DAY TO SECOND FOLLOWING
                                 AND INTERVAL '1 05:00:00' DAY TO SECOND FOLLOWING)"""))
    unplaced = (events.filter("user_id IS NULL OR ts IS NULL")
                .withColumns({"copy": F.lit(0), "events_in_window": F.lit(0).cast("long")}))
    columns = ["event_id", "user_id", "ts", "event_type", "copy", "events_in_window"]
    return (counted.select(columns).unionByName(unplaced.select(columns))
            .filter("event_type = 'purchase' AND copy = 0")
            .select("event_id", "user_id", "ts", F.expr("ts + INTERVAL '1 05' DAY TO HOUR").alias("follow_up_until"),
                    F.expr("ts + INTERVAL '2-3' YEAR TO MONTH").alias("warranty_until"), "events_in_window"))
