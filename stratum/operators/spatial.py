"""Joins by distance on the surface of the earth."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0  # metres
BLOCK_POINTS = 2_000
CUBE_EDGE = 4  # times the distance; most points then have all their neighbours in a single cube


def _on_sphere(latitude: Column, longitude: Column) -> list[Column]:
    """Position in metres on three axes through the centre of the earth."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [EARTH_RADIUS * F.cos(lat) * F.cos(lon), EARTH_RADIUS * F.cos(lat) * F.sin(lon), EARTH_RADIUS * F.sin(lat)]


def great_circle_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Length of the shortest way over the surface between two points given in degrees."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def cubes_around(places: DataFrame, axes: Mapping[str, Column], reach: float, edge: float) -> DataFrame:
    """``places`` once for each cube that holds anything at most ``reach`` away; the columns ``axes`` number the cube."""
    for name, axis in axes.items():
        places = places.withColumn(name, F.explode(F.sequence(F.floor((axis - reach) / edge), F.floor((axis + reach) / edge))))
    return places


def count_within(points: DataFrame, latitude: str, longitude: str, metres: float, out: str,
                 block_points: int = BLOCK_POINTS) -> DataFrame:
    """Add ``out``: how many other rows lie at most ``metres`` away; NULL for a row without a point.

    A latitude beyond 90 or a longitude beyond 180 degrees is no point.  Space is cut into cubes with edges of a few
    times ``metres``.  A point looks for neighbours in its cube and in those that begin within ``metres`` of it, also at
    the poles and across the 180th meridian.  Rows at the very same point are counted once and weighted, and a crowded cube is compared in
    blocks of about ``block_points`` points that different tasks can take.
    """
    lat, lon = F.col(latitude).cast("double"), F.col(longitude).cast("double")
    valid = lat.between(-90, 90) & lon.between(-180, 180)
    places = (points.filter(valid).groupBy(lat.alias("_lat"), lon.alias("_lon")).agg(F.count(F.lit(1)).alias("_rows")))
    reach = metres + 1  # more than any rounding of the positions
    edge = CUBE_EDGE * reach
    names = ["_x", "_y", "_z"]
    axes = dict(zip(names, _on_sphere(F.col("_lat"), F.col("_lon")), strict=True))
    placed = places.select("*", *[F.floor(axis / edge).alias(n) for n, axis in axes.items()])
    blocks = placed.groupBy(*names).agg(F.ceil(F.count(F.lit(1)) / block_points).alias("_blocks"))
    seekers = (cubes_around(places.drop("_rows"), axes, reach, edge).join(blocks, names)
               .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))).drop("_blocks"))
    found = (placed.join(blocks, names)
             .select(*names, F.pmod(F.xxhash64("_lat", "_lon"), "_blocks").alias("_block"),
                     F.col("_lat").alias("_lat2"), F.col("_lon").alias("_lon2"), "_rows"))
    distance = great_circle_metres(F.col("_lat"), F.col("_lon"), F.col("_lat2"), F.col("_lon2"))
    counts = (seekers.join(found, [*names, "_block"]).filter(distance <= metres)
              .groupBy("_lat", "_lon").agg((F.sum("_rows") - 1).alias(out)))
    return points.drop(out).join(counts, (lat == F.col("_lat")) & (lon == F.col("_lon")), "left").drop("_lat", "_lon")

