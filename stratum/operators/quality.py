"""Data-quality checks and profiles over raw tables.

Every check reads its table once: column-wise checks unpivot the checked
columns into (column, value) rows with one ``stack`` expression and group
them; rule counts are one aggregate of ``count_if`` expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control characters U+0000-U+001F and U+007F, carriage return included.
CONTROL_CHARS = "[\\x{0000}-\\x{001F}\\x{007F}]"


def _unpivot(df: DataFrame, cols: Sequence[str], value_name: str = "value") -> DataFrame:
    """(column_name, value) rows for the listed columns, values cast to string."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    return df.select(F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, {value_name})"))


def key_problems(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values carried by more than one row, NULL, or blank, with their row counts."""
    counted = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(
        F.count(F.lit(1)).alias("row_count"))
    blank = F.col("key_value").rlike(r"^ *\z")
    return counted.filter((F.col("row_count") > 1) | F.col("key_value").isNull() | blank).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "key_value", "row_count")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def hidden_characters(df: DataFrame, table: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Values with leading or trailing spaces or control characters, with their UTF-8 hex."""
    cols = list(cols) if cols is not None else string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, value string, value_hex string, row_count bigint")
    values = _unpivot(df, cols)
    v = F.col("value")
    offends = v.startswith(" ") | v.endswith(" ") | v.rlike(CONTROL_CHARS)
    return values.filter(v.isNotNull() & offends).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "column_name", "value",
        F.hex(F.encode("value", "UTF-8")).alias("value_hex"), "row_count")


def value_domains(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Distinct raw values (NULL included) of coded columns with their row counts."""
    return _unpivot(df, cols).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "column_name", "value", "row_count")


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows breaking each rule, one row per rule (0 when none), from one aggregate."""
    names = list(rules)
    counts = df.agg(*[F.count_if(F.coalesce(rules[n], F.lit(False))).alias(f"_r{i}")
                      for i, n in enumerate(names)])
    pairs = ", ".join(f"'{n}', _r{i}" for i, n in enumerate(names))
    return counts.select(F.expr(f"stack({len(names)}, {pairs}) AS (rule, violations)"))


def table_shape(df: DataFrame, table: str) -> DataFrame:
    """Row count, column count and 'name type' list of one table.

    The column list comes from the schema; only the row count reads data.
    """
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.lit(types).alias("column_types"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
