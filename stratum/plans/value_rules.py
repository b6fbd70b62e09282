"""Arithmetic rules stored as text, whose operands are other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.tables import read_table

RULE = r"\A *([0-9]+) *([-+*/]) *([0-9]+) *\z"


def row_reference_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer of every rule such as ``12+7``: the values of rows 12 and 7, combined.

    NULL for a malformed rule, a missing row or value, and a division by zero.  Quotients are rounded half
    away from zero to four decimals.
    """
    rules = read_table(spark, tables_dir, "value_rules")
    part = [F.when(F.col("rule").rlike(RULE), F.regexp_extract("rule", RULE, i)) for i in (1, 2, 3)]
    parsed = rules.select("id", "rule", part[0].try_cast("long").alias("a"), part[1].alias("op"), part[2].try_cast("long").alias("b"))
    values = rules.select("id", F.col("val").cast("decimal(18,0)").alias("val"))
    x, y = (values.select(F.col("id").alias(f"{n}_id"), F.col("val").alias(n)) for n in "xy")
    joined = parsed.join(x, F.col("a") == F.col("x_id"), "left").join(y, F.col("b") == F.col("y_id"), "left")
    # Whole division of doubled numbers rounds exactly, where a decimal quotient could be rounded twice.
    top = F.abs("x") * F.lit(20_000) + F.abs("y")
    quotient = F.when(F.col("y") != 0, F.call_function("div", top, F.abs("y") * F.lit(2)) * F.signum(F.col("x") * F.col("y")).cast("int"))
    answer = (F.when(F.col("op") == "+", (F.col("x") + F.col("y")).cast("decimal(24,4)"))
              .when(F.col("op") == "-", (F.col("x") - F.col("y")).cast("decimal(24,4)"))
              .when(F.col("op") == "*", (F.col("x") * F.col("y")).cast("decimal(24,4)"))
              .when(F.col("op") == "/", (quotient.cast("decimal(20,0)") * F.lit("0.0001").cast("decimal(4,4)")).cast("decimal(24,4)")))
    return joined.select("id", "rule", answer.alias("answer"))
