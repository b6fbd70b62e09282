"""Joins between names that may hold typing errors."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 10  # characters; shorter runs are shared by too many names
MOST_ERRORS = 2
SHORT = RUN * (MOST_ERRORS + 1)  # from this length on, a name has enough runs that do not overlap

# Letters with accents and what is left without them, by Unicode's own decomposition.
_DECOMPOSED = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in range(0xC0, 0x2000)}
_ACCENTED = {c: d[0] for c, d in _DECOMPOSED.items() if len(d) > 1 and all(map(unicodedata.combining, d[1:]))}


def fold_name(name: Column | str) -> Column:
    """A name in lower case without outer spaces and accents."""
    bare = F.regexp_replace(F.lower(F.trim(name)), r"\p{M}", "")
    return F.translate(bare, "".join(_ACCENTED), "".join(_ACCENTED.values()))


def _without_letters(name: Column, most: int) -> Column:
    """The name itself and what is left of it without any one to ``most`` characters."""
    def drop_one(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                           lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    left = F.array(name)
    for _ in range(most):
        left = F.array_distinct(F.concat(left, F.flatten(F.transform(left, drop_one))))
    return left


def similar_names(typed: DataFrame, names: DataFrame) -> DataFrame:
    """``(typed, name, edit_distance)`` for the known names closest to each typed one, at most two errors away.

    Both inputs have one column of folded names.  Two errors leave one of three separate runs of characters intact,
    moved by two places at most.  So a typed name looks for the three of its runs that the fewest known names hold, and
    only names that hold one of them are compared.  Names too short for three runs, as most are, meet known ones on what
    is left of both without one or two characters.  Equal to a comparison of all pairs.

    What is left of a name takes many times the name's room, so it is hashed and never broadcast.
    """
    typed, names = typed.toDF("typed").dropna().distinct(), names.toDF("name").dropna().distinct()

    def run(text: str) -> Column:
        return F.substring(F.col(text), F.col("at"), F.lit(RUN))

    def starts(text: str, step: int) -> Column:
        return F.explode(F.sequence(F.lit(1), F.length(text) - RUN + 1, F.lit(step))).alias("at")

    held = names.filter(F.length("name") >= SHORT - MOST_ERRORS).select("name", starts("name", 1)).select("name", "at", run("name").alias("run"))
    counts = held.groupBy("run").agg(F.count(F.lit(1)).alias("names"))
    wanted = (typed.filter(F.length("typed") >= SHORT).select("typed", starts("typed", RUN))
              .select("typed", "at", run("typed").alias("run")).join(counts, "run", "left"))
    rarest = wanted.groupBy("typed").agg(F.slice(F.array_sort(F.collect_list(
        F.struct(F.coalesce("names", F.lit(0)).alias("names"), "at", "run"))), 1, MOST_ERRORS + 1).alias("runs"))
    seekers = rarest.select("typed", F.inline("runs")).select("typed", "run", F.col("at").alias("_at"))
    by_runs = seekers.hint("merge").join(held.hint("merge"), "run").filter(F.abs(F.col("at") - F.col("_at")) <= MOST_ERRORS).select("typed", "name")

    def remains(df: DataFrame, name: str, longest: int) -> DataFrame:
        hashes = F.transform(_without_letters(F.col(name), MOST_ERRORS), lambda left: F.xxhash64(left))
        return df.filter(F.length(name) <= longest).select(F.xxhash64(name).alias(f"_{name}"), F.explode(hashes).alias("left")).hint("merge")

    met = (remains(typed, "typed", SHORT - 1).join(remains(names, "name", SHORT - 1 + MOST_ERRORS), "left")
           .select("_typed", "_name").distinct())
    by_remains = (met.join(typed.hint("merge"), F.col("_typed") == F.xxhash64("typed"))
                  .join(names.hint("merge"), F.col("_name") == F.xxhash64("name")).select("typed", "name"))
    distance = F.levenshtein("typed", "name", MOST_ERRORS)
    close = by_runs.unionAll(by_remains).distinct().withColumn("edit_distance", distance).filter("edit_distance >= 0")
    best = close.groupBy(F.col("typed").alias("_typed")).agg(F.min("edit_distance").alias("_least"))
    return close.join(best.hint("merge"), (F.col("typed") == F.col("_typed")) & (F.col("edit_distance") == F.col("_least"))).select(
        "typed", "name", "edit_distance")
