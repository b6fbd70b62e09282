"""Legislator cohorts: first terms, retention by term start and by year end, runs and streaks.

Terms are deduplicated on (legislator, term number), the only copies the
table allows.  Retention counts distinct legislators per cohort and period; the
year-end variant explodes each term to the 31 Decembers it covers (a handful
per term) instead of joining terms to a calendar table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import age_years, ratio
from stratum.operators.cohorts import retention, with_first_seen, year_end_periods
from stratum.operators.sequences import break_ids, chunked_runs, sandwiches
from stratum.operators.survival import survival_table
from stratum.sources.tables import read_table

ID = "id_bioguide"
TERM_ORDER = ("term_start", "term_number")


def distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legislator_terms").dropDuplicates([ID, "term_number"])


def first_terms(terms: DataFrame) -> DataFrame:
    """Per legislator: first term date, its state (smallest term number on ties), term count."""
    first = F.min(F.struct("term_start", "term_number", "state"))
    return terms.groupBy(ID).agg(
        first.alias("_f"), F.count_distinct("term_number").alias("terms")
    ).select(ID, F.col("_f.term_start").alias("first_term"),
             F.col("_f.state").alias("first_state"), "terms")


def legislator_first_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each legislator's first term date, first state and number of terms."""
    return first_terms(distinct_terms(spark, tables_dir))


def retention_by_term_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legislators starting a term in each whole year after their first term, as a share."""
    terms = with_first_seen(distinct_terms(spark, tables_dir), ID, "term_start", "first_term")
    periods = terms.select(ID, age_years("first_term", "term_start").alias("period"))
    return retention(periods, ID).select(
        "period", "cohort_retained", "cohort_size", "pct_retained")


def _year_end(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    terms = with_first_seen(distinct_terms(spark, tables_dir), ID, "term_start", "first_term")
    return year_end_periods(terms, ID, "term_start", "term_end", "first_term", keep=keep)


def retention_by_year_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legislators in office on each 31 December after their first term, as a share."""
    return retention(_year_end(spark, tables_dir), ID).select(
        "period", "cohort_retained", "cohort_size", "pct_retained")


def _year_end_with_first_year(spark, tables_dir) -> DataFrame:
    terms = with_first_seen(distinct_terms(spark, tables_dir), ID, "term_start", "first_term")
    terms = terms.withColumn("first_year", F.year("first_term").cast("int"))
    return year_end_periods(terms, ID, "term_start", "term_end", "first_term", keep=["first_year"])


def retention_by_first_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per cohort sharing the calendar year of the first term."""
    return retention(_year_end_with_first_year(spark, tables_dir), ID, ["first_year"]).select(
        "first_year", "period", "cohort_retained", "cohort_size", "pct_retained")


def retention_pivot(spark: SparkSession, tables_dir: str, periods: int = 10) -> DataFrame:
    """Year-end retention in percent with periods 0..``periods`` as columns, per first year."""
    ret = retention(_year_end_with_first_year(spark, tables_dir), ID, ["first_year"])
    cells = [F.coalesce(F.max(F.when(F.col("period") == p, ratio(
        F.col("cohort_retained"), F.col("cohort_size"), 2, factor=100))), F.lit(0.0)).alias(f"yr_{p}")
        for p in range(periods + 1)]
    return ret.groupBy("first_year").agg(F.max("cohort_size").alias("cohort_size"), *cells)


def retention_by_century(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per cohort whose first term began in the same century."""
    terms = with_first_seen(distinct_terms(spark, tables_dir), ID, "term_start", "first_term")
    terms = terms.withColumn("first_century",
                             (F.floor(F.year("first_term") / 100) + 1).cast("int"))
    periods = year_end_periods(terms, ID, "term_start", "term_end", "first_term",
                               keep=["first_century"])
    return retention(periods, ID, ["first_century"]).select(
        "first_century", "period", "cohort_retained", "cohort_size", "pct_retained")


def retention_by_first_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per cohort sharing the state of the first term.

    One state holds over a quarter of all legislators; the distinct count runs
    on (state, period, legislator) keys first, so that state's rows are spread
    across tasks before the small final count.
    """
    terms = distinct_terms(spark, tables_dir)
    firsts = first_terms(terms).select(ID, "first_term", "first_state")
    joined = terms.join(firsts, ID)
    periods = year_end_periods(joined, ID, "term_start", "term_end", "first_term",
                               keep=["first_state"])
    return retention(periods, ID, ["first_state"]).select(
        "first_state", "period", "cohort_retained", "cohort_size", "pct_retained")


def party_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end of each run of consecutive terms served for the same party.

    Runs are found per legislator and term start date and stitched across
    dates (``chunked_runs``), so no legislator's terms need to share one task.
    """
    runs = chunked_runs(distinct_terms(spark, tables_dir), ID, "term_start", list(TERM_ORDER), "party")
    return runs.select(ID, "party", F.col("_first.term_start").alias("run_start"),
                       F.col("_last.term_start").alias("run_end"), F.col("run_length").alias("terms"))


def party_switch_and_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legislators who served for a, then b, then a again on three consecutive terms."""
    found = sandwiches(distinct_terms(spark, tables_dir), [ID], TERM_ORDER, "party",
                       keep=["term_start"])
    return found.select(ID, F.col("_a").alias("party_a"), F.col("_b").alias("party_b"),
                        F.col("term_start").alias("middle_term_start"))


def continuous_service_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each stretch of back-to-back terms served without a break."""
    terms = distinct_terms(spark, tables_dir)
    w = Window.partitionBy(ID).orderBy(*TERM_ORDER)
    prev_end = F.lag("term_end").over(w)
    continues = prev_end.isNotNull() & (F.col("term_start") <= prev_end)
    chained = break_ids(terms, [ID], TERM_ORDER, continues)
    return chained.groupBy(ID, "_chain").agg(
        F.min(F.struct(*TERM_ORDER)).alias("_first"),
        F.max(F.struct(*TERM_ORDER, "term_end")).alias("_last"),
        F.count(F.lit(1)).alias("terms"),
    ).select(ID, F.col("_first.term_start").alias("streak_start"),
             F.col("_last.term_end").alias("streak_end"), "terms")


def latest_term_party(spark: SparkSession, tables_dir: str, party: str = "Harbor") -> DataFrame:
    """Legislators whose most recent term was served for ``party``."""
    latest = distinct_terms(spark, tables_dir).groupBy(ID).agg(
        F.max(F.struct(*TERM_ORDER, "party", "state")).alias("_l"))
    return latest.filter(F.col("_l.party") == party).select(
        ID, F.col("_l.term_start").alias("last_term_start"), F.col("_l.state").alias("state"))


def legislator_service_survival(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Share of legislators still in service after each number of whole years.

    Service runs from the first term's start to the last term's end.  If that end is after ``as_of``, missing or before
    its start, the service is unfinished and counts for as long as it is known.
    """
    day = F.lit(as_of)
    last = F.max(F.struct("term_start", "term_number", "term_end"))
    served = read_table(spark, tables_dir, "legislator_terms").filter(F.col("term_start") <= day).groupBy("id_bioguide").agg(
        F.min("term_start").alias("first"), last.alias("last")).select("first", "last.term_start", "last.term_end")
    unknown = F.col("term_end").isNull() | (F.col("term_end") < F.col("term_start"))
    until = F.when(unknown, F.col("term_start")).otherwise(F.least("term_end", day))
    spells = served.select(age_years("first", until).alias("years"), (~unknown & (F.col("term_end") <= day)).alias("over"))
    return survival_table(spells, "years", F.col("over")).withColumnRenamed("ended", "left_office")
