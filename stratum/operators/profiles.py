"""Column profiles that are stored per delivery and merged without reading the deliveries again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

SKETCH_BITS = 14  # the number of distinct values is within 2 percent in 99 of 100 cases


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, smallest and largest value as text, and a sketch of its distinct values."""
    found = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        # The sketch ignores empty text, so every value gets a mark in front.
        sketch = F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), F.lit(SKETCH_BITS))
        found.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(isinstance(field.dataType, NumericType)).alias("is_number"),
            F.count(F.lit(1)).alias("row_count"), F.count_if(value.isNull()).alias("null_count"),
            F.min(value).cast("string").alias("min_value"), F.max(value).cast("string").alias("max_value"),
            sketch.alias("sketch")))
    return df.agg(F.array(*found).alias("columns")).select(F.inline("columns"))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per column from those of any number of deliveries, in any order."""
    def rank(text: str):
        # Numbers compare as numbers; columns without any value in a delivery take no part.
        return F.when(F.col(text).isNotNull(), F.struct(F.when(F.col("is_number"), F.col(text).cast("decimal(38,9)")), text))

    return profiles.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.min_by("min_value", rank("min_value")).alias("min_value"), F.max_by("max_value", rank("max_value")).alias("max_value"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"))
