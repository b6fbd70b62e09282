"""Lead and deal book reports: rollups, monthly trends, pivots, quotas and lead follow-up.

Leads hold one row per customer (repeated rows are copies); won deals are the
closed sales of those customers.  Every report aggregates before it joins where
it can, so the shuffles carry partial sums rather than deal rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import ratio
from stratum.operators.fuzzy import fold_name, similar_names
from stratum.sources.tables import read_table

MONTH_COLUMNS = ("jan", "feb", "mar", "apr", "may", "jun",
                 "jul", "aug", "sep", "oct", "nov", "dec")
# The deal categories of the book, in the order the month-name report shows them.
DEAL_CATEGORIES = ("Software", "Hardware", "Services", "Training", "Support Plan")
# Yearly targets per sales person used when the caller gives none.
DEFAULT_TARGETS = (
    ("Anselm Quarry", "1500000.00"),
    ("Brisa Holloway", "1400000.00"),
    ("Cato Fenwick", "1300000.00"),
    ("Delphine Ashby", "1200000.00"),
    ("Ewan Marlow", "1100000.00"),
    ("Fia Thorne", "1000000.00"),
    ("Gideon Pell", "900000.00"),
    ("Hester Vane", "800000.00"),
    ("Ivo Lindgren", "700000.00"),
    ("Juno Calder", "600000.00"),
)

ALL_REGIONS = "ALL REGIONS"
ALL_STATES = "ALL STATES"


def distinct_leads(leads: DataFrame) -> DataFrame:
    """Leads with repeated rows removed; rows sharing a cust_id are copies."""
    return leads.dropDuplicates(["cust_id"])


def _money_sum(c) -> F.Column:
    return F.sum(c).cast("decimal(20,2)")


# ---------------------------------------------------------------- rollup

def region_state_rollup(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Deal sales and counts by region and state with labelled subtotals and total."""
    joined = deals.join(distinct_leads(leads).select("cust_id", "region", "state"), "cust_id")
    rolled = joined.rollup("region", "state").agg(
        _money_sum("sales_amt").alias("state_sales"),
        F.count(F.lit(1)).alias("conversion_count"),
        F.grouping("region").alias("_gr"),
        F.grouping("state").alias("_gs"),
    )
    return rolled.select(
        F.when(F.col("_gr") == 1, F.lit(ALL_REGIONS)).otherwise(F.col("region")).alias("region"),
        F.when(F.col("_gs") == 1, F.lit(ALL_STATES)).otherwise(F.col("state")).alias("state"),
        "state_sales", "conversion_count")


def region_state_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal sales and conversions by region and state, with subtotals and a grand total."""
    return region_state_rollup(read_table(spark, tables_dir, "leads"),
                               read_table(spark, tables_dir, "won_deals"))


# ---------------------------------------------------------------- monthly trends

def monthly_lead_counts(leads: DataFrame) -> DataFrame:
    """Leads per calendar month with growth over the previous calendar month.

    The aggregate has one row per month, so the ordered window that finds the
    previous month runs over a few hundred rows at most.
    """
    monthly = (distinct_leads(leads)
               .groupBy(F.year("lead_date").alias("lead_year"),
                        F.month("lead_date").alias("lead_month"))
               .agg(F.count(F.lit(1)).alias("leads")))
    idx = F.col("lead_year") * 12 + F.col("lead_month")
    w = Window.orderBy(idx)
    prev_idx = F.lag(idx).over(w)
    prev_leads = F.when(prev_idx == idx - 1, F.lag("leads").over(w))
    growth = ratio(F.col("leads") - prev_leads, prev_leads, 2, factor=100)
    return monthly.select(F.col("lead_year").cast("int"), F.col("lead_month").cast("int"),
                          "leads", growth.alias("growth_pct"))


def leads_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads generated per month and their percent growth over the previous month."""
    return monthly_lead_counts(read_table(spark, tables_dir, "leads"))


def monthly_report(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Monthly leads and growth beside deal sales and the smallest and largest deal.

    The smallest and largest deals are picked as whole rows with a struct
    min/max (amount first, then the attributes to break ties), an ordinary
    aggregate that Spark combines map-side.
    """
    trend = monthly_lead_counts(leads).withColumnRenamed("lead_year", "year") \
        .withColumnRenamed("lead_month", "month")
    lead_attrs = distinct_leads(leads).select("cust_id", "city", "state", "region")
    d = deals.join(lead_attrs, "cust_id", "left")
    attrs = ["category", "sp_assigned", "city", "state", "region"]
    priced = F.when(F.col("sales_amt").isNotNull(),
                    F.struct(F.col("sales_amt"), *[F.col(a) for a in attrs]))
    monthly_deals = d.groupBy(F.year("order_date").cast("int").alias("year"),
                              F.month("order_date").cast("int").alias("month")).agg(
        _money_sum("sales_amt").alias("monthly_sales"),
        F.min(priced).alias("_min"),
        F.max(priced).alias("_max"))
    joined = trend.join(monthly_deals, ["year", "month"], "full")
    out = [F.col("year"), F.col("month"),
           F.coalesce(F.col("leads"), F.lit(0)).cast("long").alias("leads"),
           F.col("growth_pct").alias("leads_growth_pct"),
           "monthly_sales"]
    for side, src in (("min", "_min"), ("max", "_max")):
        out.append(F.col(f"{src}.sales_amt").alias(f"{side}_sale"))
        for a, name in zip(attrs, ["category", "person", "city", "state", "region"]):
            out.append(F.col(f"{src}.{a}").alias(f"{side}_{name}"))
    return joined.select(*out)


def monthly_leads_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One monthly report of leads, their growth, deal sales and the extreme deals."""
    return monthly_report(read_table(spark, tables_dir, "leads"),
                          read_table(spark, tables_dir, "won_deals"))


# ---------------------------------------------------------------- sales people

def attainment(deals: DataFrame, targets: DataFrame) -> DataFrame:
    """Share of each listed person's target reached; credit notes reduce sales."""
    per_person = deals.groupBy(F.col("sp_assigned").alias("sales_person")).agg(
        _money_sum("sales_amt").alias("sales"))
    joined = targets.join(per_person, "sales_person", "left")
    sales = F.coalesce(F.col("sales"), F.lit(0).cast("decimal(20,2)"))
    return joined.select(
        "sales_person",
        F.col("target").cast("decimal(10,2)").alias("target"),
        sales.alias("sales"),
        ratio(sales, F.col("target"), 2, factor=100).alias("pct_attained"))


def targets_frame(spark: SparkSession, targets: Sequence[tuple[str, str]]) -> DataFrame:
    """The caller's (sales_person, target) list as a DataFrame."""
    return spark.createDataFrame(list(targets), "sales_person string, target string") \
        .select("sales_person", F.col("target").cast("decimal(10,2)").alias("target"))


def quota_attainment(spark: SparkSession, tables_dir: str,
                     targets: Sequence[tuple[str, str]] = DEFAULT_TARGETS) -> DataFrame:
    """Share of each sales person's target reached by their closed deals."""
    return attainment(read_table(spark, tables_dir, "won_deals"), targets_frame(spark, targets))


def sellers_without_deals(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Persons assigned to leads who never closed a deal, with their lead counts."""
    assigned = (leads.filter(F.col("sp_assigned").isNotNull())
                .groupBy(F.col("sp_assigned").alias("sales_person"))
                .agg(F.count_distinct("cust_id").alias("leads_assigned")))
    sellers = deals.filter(F.col("sp_assigned").isNotNull()) \
        .select(F.col("sp_assigned").alias("sales_person")).distinct()
    return assigned.join(sellers, "sales_person", "left_anti")


def persons_without_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales persons assigned to leads who never closed a deal."""
    return sellers_without_deals(read_table(spark, tables_dir, "leads"),
                                 read_table(spark, tables_dir, "won_deals"))


# ---------------------------------------------------------------- pivots

def monthly_pivot(df: DataFrame, by: Sequence, month_col, value_col: str,
                  names: Sequence[str] = MONTH_COLUMNS) -> DataFrame:
    """One column per calendar month holding the sum of ``value_col``; 0 when empty.

    Written as twelve conditional sums in one aggregate: a single pass that
    needs no list of pivot values from the data.
    """
    value = F.col(value_col)
    zero = F.lit(0).cast("decimal(20,2)")
    cells = [F.coalesce(F.sum(F.when(month_col == m, value)).cast("decimal(20,2)"), zero).alias(n)
             for m, n in enumerate(names, start=1)]
    return df.groupBy(*by).agg(*cells)


def _deals_with_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = distinct_leads(read_table(spark, tables_dir, "leads")) \
        .select("cust_id", "city", "state", "region")
    return read_table(spark, tables_dir, "won_deals").join(leads, "cust_id")


def city_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal sales of each city per year, one column per calendar month."""
    d = _deals_with_leads(spark, tables_dir)
    return monthly_pivot(d, [F.year("order_date").cast("int").alias("order_year"), "state", "city"],
                         F.month("order_date"), "sales_amt")


def region_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal sales of each region per year, one column per calendar month."""
    d = _deals_with_leads(spark, tables_dir)
    return monthly_pivot(d, [F.year("order_date").cast("int").alias("order_year"), "region"],
                         F.month("order_date"), "sales_amt")


def category_column(category: str) -> str:
    return category.lower().replace(" ", "_") + "_sales"


def sales_by_month_name(deals: DataFrame, categories: Sequence[str] = DEAL_CATEGORIES) -> DataFrame:
    """Deal sales per month name, one column per category, with a total row last.

    ``rollup`` on the month adds the total row in the same aggregate.
    """
    zero = F.lit(0).cast("decimal(20,2)")
    cells = [F.coalesce(_money_sum(F.when(F.col("category") == c, F.col("sales_amt"))), zero)
             .alias(category_column(c)) for c in categories]
    rolled = (deals.withColumn("_m", F.month("order_date"))
              .rollup("_m").agg(*cells, F.grouping("_m").alias("_g")))
    month_name = F.date_format(F.make_date(F.lit(2000), F.col("_m"), F.lit(1)), "MMMM")
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit("*** TOTAL ***")).otherwise(month_name).alias("sale_month"),
        F.when(F.col("_g") == 1, F.lit(13)).otherwise(F.col("_m")).cast("int").alias("month_order"),
        *[category_column(c) for c in categories])


def category_sales_by_month_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal sales per month name with one column per deal category and a total row."""
    deals = read_table(spark, tables_dir, "won_deals").filter(F.col("order_date").isNotNull())
    return sales_by_month_name(deals)


# ---------------------------------------------------------------- follow-up

def first_deal_within(leads: DataFrame, deals: DataFrame, max_days: int) -> DataFrame:
    """For each lead, the first deal of its customer within ``max_days`` of the lead.

    An equi-join on the customer with a date-range condition: each customer's
    leads meet only that customer's deals, never a cross product.
    """
    l = distinct_leads(leads).select("cust_id", "lead_date")
    d = deals.select(F.col("cust_id").alias("_cid"), "order_date")
    cond = ((l.cust_id == d._cid) & (d.order_date >= l.lead_date)
            & (d.order_date <= F.date_add(l.lead_date, max_days)))
    joined = l.join(d, cond)
    return joined.groupBy("cust_id", "lead_date").agg(
        F.min("order_date").alias("first_deal_date"),
        F.count(F.lit(1)).alias("deals_in_window"),
    ).select("cust_id", "lead_date", "first_deal_date",
             F.datediff("first_deal_date", "lead_date").alias("days_to_deal"),
             "deals_in_window")


def lead_to_deal_days(spark: SparkSession, tables_dir: str, max_days: int = 30) -> DataFrame:
    """For each lead, the first deal closed within ``max_days`` days of the lead date."""
    return first_deal_within(read_table(spark, tables_dir, "leads"),
                             read_table(spark, tables_dir, "won_deals"), max_days)


# ---------------------------------------------------------------- people and follow-up

def sales_person_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales person named on a lead or a deal, once (a distinct union; NULL once)."""
    leads = read_table(spark, tables_dir, "leads").select(F.col("sp_assigned").alias("sales_person"))
    deals = read_table(spark, tables_dir, "won_deals").select(F.col("sp_assigned").alias("sales_person"))
    return leads.union(deals).distinct()


def leads_without_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads whose customer never closed a deal (NOT EXISTS semantics: NULL deal ids are ignored)."""
    leads = distinct_leads(read_table(spark, tables_dir, "leads"))
    deals = read_table(spark, tables_dir, "won_deals").select(F.col("cust_id").alias("_c"))
    return leads.join(deals, leads.cust_id == deals._c, "left_anti").select(
        "cust_id", "cust_name", "region", "state", "sp_assigned", "lead_date")


def amount_text(c) -> F.Column:
    """A decimal amount as text with thousands separators and two places, rounded half up."""
    return F.format_number(F.round(c, 2), 2)


def deal_amount_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales person: deal total and share of all deals as printable text.

    The total is written with thousands separators and two decimals, the share
    as a percent with one decimal; both are rounded half up before formatting,
    and the padded label lines the names up for printing.
    """
    deals = read_table(spark, tables_dir, "won_deals")
    per = deals.groupBy(F.col("sp_assigned").alias("sales_person")).agg(
        F.sum("sales_amt").cast("decimal(20,2)").alias("sales"))
    overall = F.sum("sales").over(Window.partitionBy())
    share = ratio(F.col("sales"), overall, 1, factor=100)
    return per.select(
        "sales_person", "sales",
        amount_text(F.col("sales")).alias("sales_text"),
        F.when(share.isNotNull(), F.concat(F.format_string("%.1f", share), F.lit("%"))).alias("share_text"),
        F.rpad(F.coalesce("sales_person", F.lit("(none)")), 20, ".").alias("label"))


def match_customer_names(typed: DataFrame, leads: DataFrame) -> DataFrame:
    """``(typed_name, cust_id, edit_distance)``: the leads whose names are closest to names typed by hand.

    Names may be two typing errors apart; outer spaces, case and accents do not count.  All leads at the smallest
    distance are listed, and a name without a lead that close has one row with NULLs.  ``typed`` has the column
    ``typed_name``; names that are equal as they stand are listed once.
    """
    wanted = typed.select("typed_name").distinct().withColumn("_typed", fold_name("typed_name"))
    known = leads.select("cust_id", fold_name("cust_name").alias("_name")).distinct()
    close = similar_names(wanted.select("_typed"), known.select("_name"))
    found = close.join(known.hint("merge"), F.col("name") == F.col("_name")).select("typed", "cust_id", "edit_distance")
    return wanted.join(found, F.col("_typed") == F.col("typed"), "left").select("typed_name", "cust_id", "edit_distance").distinct()
