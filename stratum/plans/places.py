"""Places: distances between them, and road accidents on the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.spatial import count_within
from stratum.sources.tables import read_table

_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?"
# A text point such as POINT(52.33 0.54), latitude first.
POINT = rf"(?i)\A\s*POINT\s*\(\s*({_NUMBER})\s+({_NUMBER})\s*\)\s*\z"


def symmetric_route_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pair of places, whatever its direction: the entry with the shortest distance."""
    shortest = F.min(F.struct(F.col("distance").isNull().alias("missing"), "distance", "place1", "place2"))
    return (read_table(spark, tables_dir, "distances")
            .groupBy(F.least("place1", "place2"), F.greatest("place1", "place2")).agg(shortest.alias("row"))
            .select("row.place1", "row.place2", "row.distance"))


def point_part(text: Column, group: int) -> Column:
    """Latitude (1) or longitude (2) of a text point as written; NULL for any other text."""
    bare = F.replace(text, F.lit("'"), F.lit(""))
    return F.when(bare.rlike(POINT), F.regexp_extract(bare, POINT, group))


def accident_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude of every accident."""
    return read_table(spark, tables_dir, "accidents").select(
        "accident_id", point_part(F.col("latlong"), 1).cast("double").alias("latitude"),
        point_part(F.col("latlong"), 2).cast("double").alias("longitude"))


def accident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents, fatal accidents and casualties per square of 0.01 by 0.01 degrees."""
    def cell(part: int) -> Column:
        # Decimals, so that 51.51 lies in the cell 51.51.
        return F.floor(point_part(F.col("latlong"), part).cast("decimal(30,18)"), F.lit(2)).cast("decimal(12,2)")

    fatal = F.lower("accident_severity") == "fatal"
    return (read_table(spark, tables_dir, "accidents")
            .select(cell(1).alias("cell_lat"), cell(2).alias("cell_lon"), fatal.alias("fatal"), "casualty_count")
            .filter("cell_lat IS NOT NULL").groupBy("cell_lat", "cell_lon")
            .agg(F.count(F.lit(1)).alias("accidents"), F.count_if("fatal").alias("fatal_accidents"),
                 F.coalesce(F.sum("casualty_count"), F.lit(0)).cast("long").alias("casualties")))


def accident_neighbours(spark: SparkSession, tables_dir: str, metres: float = 250.0) -> DataFrame:
    """How many other accidents happened within ``metres`` of each accident; NULL for one without a point."""
    return count_within(accident_points(spark, tables_dir), "latitude", "longitude", metres, "neighbours").select(
        "accident_id", "neighbours")
