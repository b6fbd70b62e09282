"""Monthly retail sales by kind of business: yearly trends, gaps, shares and growth.

A row repeated for the same kind and month counts once; suppressed months have
NULL sales and are treated as absent.  Offsets in time are always calendar
offsets: windows use range frames on a month or year index, or the series is
joined to itself shifted by whole months, so a missing month is never replaced
by the row before it.  All windows are partitioned by kind of business.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import calendar_month_index, ratio
from stratum.sources.tables import read_table

KIND = "kind_of_business"
# Kinds compared by default: the clothing shops against each other, and a
# group of leisure shops.
DEFAULT_PAIR = ("Womenswear shops", "Menswear shops")
DEFAULT_KINDS = ("Bookshops", "Sporting goods shops", "Hobby and craft shops")


def monthly_series(raw: DataFrame) -> DataFrame:
    """One row per kind and month (copies removed), with a calendar month index."""
    return (raw.dropDuplicates([KIND, "sales_month"])
            .select(KIND, "sales_month", "sales",
                    calendar_month_index("sales_month").alias("_mi")))


def yearly_sales(raw: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Yearly sums of non-NULL sales per kind (NULL when a whole year is suppressed)."""
    series = monthly_series(raw)
    if kinds:
        series = series.filter(F.col(KIND).isin(list(kinds)))
    return series.groupBy(KIND, F.year("sales_month").cast("int").alias("sales_year")).agg(
        F.sum("sales").cast("decimal(22,2)").alias("sales"),
        F.count("sales").alias("months_reported"))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_monthly")


def retail_yearly_trend(spark: SparkSession, tables_dir: str,
                        kinds: Sequence[str] = DEFAULT_KINDS) -> DataFrame:
    """Yearly sales of chosen kinds of business."""
    return yearly_sales(_raw(spark, tables_dir), kinds)


def retail_series_gap(spark: SparkSession, tables_dir: str, kind_a: str = DEFAULT_PAIR[0],
                      kind_b: str = DEFAULT_PAIR[1]) -> DataFrame:
    """Yearly difference, ratio and percent difference between two kinds.

    Written as conditional sums over one grouped aggregate, so both series are
    read in a single pass.
    """
    yearly = yearly_sales(_raw(spark, tables_dir), [kind_a, kind_b])
    both = yearly.groupBy("sales_year").agg(
        F.max(F.when(F.col(KIND) == kind_a, F.col("sales"))).alias("a_sales"),
        F.max(F.when(F.col(KIND) == kind_b, F.col("sales"))).alias("b_sales"))
    both = both.filter(F.col("a_sales").isNotNull() & F.col("b_sales").isNotNull())
    a, b = F.col("a_sales"), F.col("b_sales")
    return both.select(
        "sales_year", "a_sales", "b_sales", (a - b).alias("diff"),
        ratio(a, b, 4).alias("ratio"),
        ratio(a - b, b, 2, factor=100).alias("pct_diff"))


def retail_share_of_group(spark: SparkSession, tables_dir: str,
                          kinds: Sequence[str] = DEFAULT_PAIR) -> DataFrame:
    """Each chosen kind's percent of the chosen kinds' combined sales, per year."""
    yearly = yearly_sales(_raw(spark, tables_dir), kinds).filter(F.col("sales").isNotNull())
    group = F.sum("sales").over(Window.partitionBy("sales_year")).cast("decimal(22,2)")
    return yearly.select(KIND, "sales_year", "sales", group.alias("group_sales")) \
        .withColumn("pct_of_group", ratio(F.col("sales"), F.col("group_sales"), 2, factor=100))


def retail_month_share_of_year(spark: SparkSession, tables_dir: str,
                               kinds: Sequence[str] = ()) -> DataFrame:
    """Each month's percent of its kind's yearly sales; an empty list means every kind."""
    series = monthly_series(_raw(spark, tables_dir)).filter(F.col("sales").isNotNull())
    if kinds:
        series = series.filter(F.col(KIND).isin(list(kinds)))
    year_total = F.sum("sales").over(Window.partitionBy(KIND, F.year("sales_month")))
    return series.select(KIND, "sales_month", "sales",
                         year_total.cast("decimal(22,2)").alias("year_sales")) \
        .withColumn("pct_of_year", ratio(F.col("sales"), F.col("year_sales"), 2, factor=100))


def retail_index_to_first_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change of each kind's yearly sales from its first reported year."""
    yearly = yearly_sales(_raw(spark, tables_dir)).filter(F.col("sales").isNotNull())
    w = Window.partitionBy(KIND).orderBy("sales_year")
    base = F.first("sales").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return yearly.select(KIND, "sales_year", "sales", base.alias("base_sales")) \
        .withColumn("pct_from_base", ratio(F.col("sales") - F.col("base_sales"),
                                           F.col("base_sales"), 2, factor=100))


def retail_moving_average_12m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing twelve-calendar-month mean of monthly sales per kind."""
    series = monthly_series(_raw(spark, tables_dir)).filter(F.col("sales").isNotNull())
    w = Window.partitionBy(KIND).orderBy("_mi").rangeBetween(-11, 0)
    return series.select(KIND, "sales_month", "sales",
                         ratio(F.sum("sales").over(w), F.count("sales").over(w), 2).alias("moving_avg"),
                         F.count("sales").over(w).alias("months_in_window"))


def retail_year_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative sales within each calendar year per kind, restarting every January."""
    series = monthly_series(_raw(spark, tables_dir)).filter(F.col("sales").isNotNull())
    w = (Window.partitionBy(KIND, F.year("sales_month")).orderBy("_mi")
         .rangeBetween(Window.unboundedPreceding, 0))
    return series.select(KIND, "sales_month", "sales",
                         F.sum("sales").over(w).cast("decimal(22,2)").alias("sales_ytd"))


def _shifted(series: DataFrame, months: int, name: str) -> DataFrame:
    return series.filter(F.col("sales").isNotNull()).select(
        KIND, (F.col("_mi") + months).alias("_mi"), F.col("sales").alias(name))


def retail_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change of each kind's sales from the previous calendar month."""
    series = monthly_series(_raw(spark, tables_dir))
    current = series.filter(F.col("sales").isNotNull())
    joined = current.join(_shifted(series, 1, "prev_sales"), [KIND, "_mi"], "left")
    return joined.select(KIND, "sales_month", "sales", "prev_sales",
                         ratio(F.col("sales") - F.col("prev_sales"), F.col("prev_sales"), 2,
                               factor=100).alias("pct_change"))


def retail_same_month_last_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kind's monthly sales compared with the same month one year earlier."""
    series = monthly_series(_raw(spark, tables_dir))
    current = series.filter(F.col("sales").isNotNull())
    joined = current.join(_shifted(series, 12, "last_year_sales"), [KIND, "_mi"], "left")
    diff = F.col("sales") - F.col("last_year_sales")
    return joined.select(KIND, "sales_month", "sales", "last_year_sales", diff.alias("diff"),
                         ratio(diff, F.col("last_year_sales"), 2, factor=100).alias("pct_change"))


def retail_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sales per kind with the previous year's, the difference and growth."""
    yearly = yearly_sales(_raw(spark, tables_dir)).filter(F.col("sales").isNotNull()) \
        .drop("months_reported")
    prev = yearly.select(KIND, (F.col("sales_year") + 1).alias("sales_year"),
                         F.col("sales").alias("prev_year_sales"))
    joined = yearly.join(prev, [KIND, "sales_year"], "left")
    diff = F.col("sales") - F.col("prev_year_sales")
    return joined.select(KIND, "sales_year", "sales", "prev_year_sales", diff.alias("diff"),
                         ratio(diff, F.col("prev_year_sales"), 2, factor=100).alias("pct_growth"))


def retail_month_year_pivot(spark: SparkSession, tables_dir: str, kind: str = "Bookshops",
                            years: Sequence[int] = (1992, 1993, 1994)) -> DataFrame:
    """One kind's monthly sales: a row per month of the year, a column per chosen year."""
    series = monthly_series(_raw(spark, tables_dir)).filter(
        (F.col(KIND) == kind) & F.year("sales_month").isin(list(years)))
    y = F.year("sales_month")
    cells = [F.max(F.when(y == yr, F.col("sales"))).alias(f"sales_{yr}") for yr in years]
    pivot = series.groupBy(F.month("sales_month").cast("int").alias("month_number")).agg(*cells)
    name = F.date_format(F.make_date(F.lit(2000), F.col("month_number"), F.lit(1)), "MMMM")
    return pivot.select("month_number", name.alias("month_name"),
                        *[f"sales_{yr}" for yr in years])


def retail_seasonal_baseline(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each month's sales as a percent of the same month's mean over the prior ``n`` years.

    The window is partitioned by kind and month of the year and framed by a
    range of calendar years, so a missing year shrinks the frame instead of
    reaching further back; the mean is kept only when all ``n`` years are there.
    """
    series = monthly_series(_raw(spark, tables_dir)).filter(F.col("sales").isNotNull())
    w = (Window.partitionBy(KIND, F.month("sales_month")).orderBy(F.year("sales_month"))
         .rangeBetween(-n, -1))
    count = F.count("sales").over(w)
    total = F.sum("sales").over(w)
    prior = F.when(count == n, F.try_divide(total.cast("decimal(38,10)"), F.lit(n)))
    out = series.select(KIND, "sales_month", "sales", prior.alias("_prior"),
                        F.when(count == n, total).alias("_total"))
    return out.select(KIND, "sales_month", "sales", F.col("_prior").cast("double").alias("prior_avg"),
                      ratio(F.col("sales") * n, F.col("_total"), 2, factor=100).alias("pct_of_prior"))


def retail_fill_suppressed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppressed months filled with the kind's last reported value."""
    series = monthly_series(_raw(spark, tables_dir))
    w = Window.partitionBy(KIND).orderBy("_mi").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.last("sales", ignorenulls=True).over(w)
    return series.select(KIND, "sales_month", "sales", filled.alias("filled_sales")) \
        .withColumn("was_filled", F.col("sales").isNull() & F.col("filled_sales").isNotNull())


def retail_sales_forecast(spark: SparkSession, tables_dir: str, year: int = 2020, history: int = 5,
                          fade: float = 0.8) -> DataFrame:
    """Forecast the months of ``year`` per kind of business from earlier years, beside the actual sales.

    A month's forecast is the mean of the same month in the last ``history`` years, each raised by the kind's
    yearly growth over the last three years; a year counts ``fade`` times as much as the one after it.  A month
    without such history takes the kind's last known value.
    """
    known = F.col("sales").isNotNull() & (F.col("_year") < year)
    series = monthly_series(_raw(spark, tables_dir)).select(
        KIND, F.year("sales_month").alias("_year"), F.month("sales_month").alias("_month"), "_mi", "sales")
    # Twelve empty months per kind, so that none is missing.
    months = series.filter(known).select(KIND).distinct().select(
        KIND, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_month"))
    past = range(year - history, year)
    by_month = series.unionByName(months, allowMissingColumns=True).groupBy(KIND, "_month").agg(
        *[F.max(F.when(F.col("_year") == y, F.col("sales"))).cast("double").alias(f"_{y}") for y in past],
        F.max(F.when(F.col("_year") == year, F.col("sales"))).alias("actual"),
        F.max(F.when(known, F.struct("_mi", "sales"))).alias("_last"))

    def total(terms: list[Column]) -> Column:
        return reduce(add, [F.coalesce(t, F.lit(0.0)) for t in terms])

    kind = Window.partitionBy(KIND)
    pairs = [(F.col(f"_{y}"), F.col(f"_{y - 1}")) for y in past[1:][-3:]]
    later = F.sum(total([F.when(b.isNotNull(), a) for a, b in pairs])).over(kind)
    earlier = F.sum(total([F.when(a.isNotNull(), b) for a, b in pairs])).over(kind)
    grown = by_month.withColumns({
        "_growth": F.when((later > 0) & (earlier > 0), later / earlier).otherwise(1.0),
        "_last": F.max("_last").over(kind)["sales"].cast("double")})
    weight = {y: fade ** (year - 1 - y) for y in past}
    mean = F.try_divide(total([F.col(f"_{y}") * F.pow("_growth", F.lit(year - y)) * weight[y] for y in past]),
                        total([F.when(F.col(f"_{y}").isNotNull(), weight[y]) for y in past]))
    return grown.filter("_last IS NOT NULL").select(
        KIND, F.make_date(F.lit(year), "_month", F.lit(1)).alias("sales_month"),
        F.coalesce(mean, "_last").alias("forecast"), "actual")


def retail_log_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log growth of each kind's sales over the previous calendar month, and its yearly volatility.

    log_growth = ln(sales) - ln(previous month's sales), NULL when either month
    is missing or not positive.  annual_volatility is the sample standard
    deviation of the year's log growths times sqrt(12) (NULL with fewer than
    two).  Both are rounded to six places.
    """
    series = monthly_series(_raw(spark, tables_dir))
    current = series.filter(F.col("sales").isNotNull())
    joined = current.join(_shifted(series, 1, "_prev"), [KIND, "_mi"], "left")
    positive = (F.col("sales") > 0) & (F.col("_prev") > 0)
    growth = F.when(positive, F.ln(F.col("sales").cast("double")) - F.ln(F.col("_prev").cast("double")))
    with_growth = joined.select(KIND, "sales_month", "sales", growth.alias("_g"))
    year = Window.partitionBy(KIND, F.year("sales_month"))
    volatility = F.stddev_samp("_g").over(year) * F.sqrt(F.lit(12.0))
    return with_growth.select(KIND, "sales_month", "sales", F.round("_g", 6).alias("log_growth"),
                              F.round(volatility, 6).alias("annual_volatility"))
