"""Jobs over the warehouse layers: silver and gold tables, and the sales reports on gold.

Each job takes ``(spark, tables_dir, **parameters)`` where ``tables_dir`` holds
the raw source tables; the silver and gold layers are derived from them by
``stratum.plans.warehouse.Warehouse``.  Reports on the gold layer also take a folder of
stored gold tables, and then read nothing else.  Parameters have defaults so a job can
run as is; callers pass their own years, dates and categories.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import (
    age_years,
    calendar_month_index,
    first_of_month,
    ratio,
)
from stratum.operators.cohorts import retention
from stratum.operators.sequences import chunked_runs
from stratum.operators.changes import set_where
from stratum.operators.statistics import exact_median_by
from stratum.plans.deals import MONTH_COLUMNS
from stratum.plans import warehouse
from stratum.plans.warehouse import DEFAULT_AS_OF, Warehouse, warehouse_of, year_range
from stratum.session import scratch_path
from stratum.sources.store import TableStore

DEFAULT_YEAR = 2023
DEFAULT_YEARS = (2023, 2024)


_wh = warehouse_of


def _stored(spark: SparkSession, store_dir: str | None, name: str, table: DataFrame) -> DataFrame:
    """Write a silver table to its store, a new one unless given, and return the stored rows."""
    return TableStore(spark, store_dir or scratch_path(spark, "silver")).replace(name, table)


# ------------------------------------------------------------- silver and gold

def silver_crm_customers(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """CRM customers: newest version per id, trimmed names, spelled-out codes."""
    return _stored(spark, store_dir, "crm_cust_info", _wh(spark, tables_dir).silver_customers)


def silver_crm_products(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Product versions with category id, product number, line and derived end dates."""
    return _stored(spark, store_dir, "crm_prd_info", _wh(spark, tables_dir).silver_products)


def silver_crm_sales(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Sales lines with real dates and repaired sales and price figures."""
    return _stored(spark, store_dir, "crm_sales_details", _wh(spark, tables_dir).silver_sales)


def silver_erp_customers(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """ERP customers without the NAS prefix, future birth dates blanked, genders mapped."""
    return _stored(spark, store_dir, "erp_cust_az12", _wh(spark, tables_dir).silver_erp_customers)


def silver_erp_locations(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """ERP customer countries under one name per country."""
    return _stored(spark, store_dir, "erp_loc_a101", _wh(spark, tables_dir).silver_locations)


def silver_erp_categories(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Product categories with a clean maintenance flag."""
    return _stored(spark, store_dir, "erp_px_cat_g1v2", _wh(spark, tables_dir).silver_categories)


def gold_dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension with a gap-free surrogate key."""
    return _wh(spark, tables_dir).dim_customers


def gold_dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products with their category and a gap-free surrogate key."""
    return _wh(spark, tables_dir).dim_products


def gold_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact keyed by the dimensions' surrogate keys."""
    return _wh(spark, tables_dir).fact_sales


# ------------------------------------------------------------- product reports

def zero_sales_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days between the first and last order date with no sales line.

    The day spine spans the order dates' range (bounded by the calendar, not by
    the data volume); the sold days are a distinct set combined map-side.
    """
    fact = _wh(spark, tables_dir).sales_lines(attributes=()).filter(F.col("order_date").isNotNull())
    sold = fact.select(F.col("order_date").alias("d")).distinct()
    spine = fact.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")) \
        .select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return spine.join(sold, "d", "left_anti").select(F.col("d").alias("zero_sales_date"))


def categories_without_product_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories holding products without a product line, with how many."""
    dim = _wh(spark, tables_dir).dim_products
    return dim.filter(F.col("product_line") == "NA").groupBy("category") \
        .agg(F.count(F.lit(1)).alias("products"))


def subcategory_sales_range(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Smallest and largest single-line sales amount per subcategory in one year."""
    lines = _wh(spark, tables_dir).sales_lines([year_range(year)])
    return lines.groupBy("subcategory").agg(
        F.min("sales_amount").alias("min_sales_amount"),
        F.max("sales_amount").alias("max_sales_amount"))


def category_rolling_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per category with the mean over that month and the two before it.

    The window is a range frame on a calendar-month index, so a missing month is
    skipped rather than replaced by the row before it.  It runs on the monthly
    aggregate, partitioned by category.
    """
    lines = _wh(spark, tables_dir).sales_lines().filter(
        F.col("order_date").isNotNull() & F.col("category").isNotNull())
    monthly = lines.groupBy("category", first_of_month("order_date").alias("sales_month")) \
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("sales"))
    w = Window.partitionBy("category").orderBy(calendar_month_index("sales_month")).rangeBetween(-2, 0)
    return monthly.select(
        "category", "sales_month", "sales",
        ratio(F.sum("sales").over(w), F.count("sales").over(w), 2).alias("rolling_avg_3m"))


DEFAULT_SUBCATEGORIES = ("Knives", "Pans", "Drills", "Lamps")


def subcategory_orders_between(spark: SparkSession, tables_dir: str,
                               subcategories: Sequence[str] = DEFAULT_SUBCATEGORIES,
                               start: dt.date = dt.date(2023, 1, 1),
                               end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Order lines and units of chosen subcategories within a date range."""
    lines = _wh(spark, tables_dir).sales_lines([(start, end)]).filter(
        F.col("subcategory").isin(list(subcategories)))
    return lines.groupBy("subcategory").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantity").cast("long").alias("units"))


def product_cumulative_monthly_sales(spark: SparkSession, tables_dir: str,
                                     years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Each product's monthly sales in chosen years with a running total per year."""
    lines = _wh(spark, tables_dir).sales_lines([year_range(y) for y in years]).filter(
        F.col("product_key").isNotNull())
    monthly = lines.groupBy(
        "product_number", "product_name",
        F.year("order_date").cast("int").alias("order_year"),
        F.month("order_date").cast("int").alias("order_month"),
    ).agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("sales"))
    w = (Window.partitionBy("product_number", "product_name", "order_year")
         .orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0))
    return monthly.withColumn("cumulative_sales", F.sum("sales").over(w).cast("long"))


def colour_products_never_sold(spark: SparkSession, tables_dir: str, colour: str = "Red") -> DataFrame:
    """Current products whose name holds a space followed by the colour and that never sold."""
    wh = _wh(spark, tables_dir)
    coloured = wh.dim_products.filter(
        F.lower("product_name").contains(" " + colour.lower()))
    sold = wh.sales_lines(attributes=()).filter(F.col("product_key").isNotNull()).select("product_key").distinct()
    return coloured.join(sold, "product_key", "left_anti") \
        .select("product_id", "product_number", "product_name")


def subcategories_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's distinct subcategories as one sorted, comma-separated text."""
    dim = _wh(spark, tables_dir).dim_products.filter(F.col("category").isNotNull())
    return dim.groupBy("category").agg(
        F.array_join(F.array_sort(F.collect_set("subcategory")), ", ").alias("subcategories"))


def category_share_of_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's total sales and its percent of all categories' sales."""
    wh = _wh(spark, tables_dir)
    dim = wh.dim_products.filter(F.col("category").isNotNull()).select("product_key", "category")
    per_product = wh.sales_lines(attributes=()).groupBy("product_key").agg(F.sum("sales_amount").alias("s"))
    per_cat = dim.join(per_product, "product_key", "left").groupBy("category") \
        .agg(F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("sales"))
    overall = F.sum("sales").over(Window.partitionBy()).cast("long")
    return per_cat.select("category", "sales", overall.alias("overall_sales")) \
        .withColumn("pct_of_overall", ratio(F.col("sales"), F.col("overall_sales"), 1, factor=100))


def line_average_price(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Average unit price of sold lines per product line in one year."""
    lines = _wh(spark, tables_dir).sales_lines([year_range(year)])
    return lines.groupBy("product_line").agg(
        ratio(F.sum("price"), F.count("price"), 2).alias("avg_price"))


def lowest_subcategory_per_category(spark: SparkSession, tables_dir: str,
                                    year: int = DEFAULT_YEAR, quarter: int = 2) -> DataFrame:
    """Per category, the subcategories with the lowest sales in one quarter (ties kept)."""
    start = dt.date(year, 3 * (quarter - 1) + 1, 1)
    end = dt.date(year + 1, 1, 1) if quarter == 4 else dt.date(year, 3 * quarter + 1, 1)
    lines = _wh(spark, tables_dir).sales_lines(
        [(start, end - dt.timedelta(days=1))]).filter(F.col("category").isNotNull())
    sums = lines.groupBy("category", "subcategory").agg(
        F.sum("sales_amount").cast("long").alias("total_sales"))
    lowest = F.min("total_sales").over(Window.partitionBy("category"))
    return sums.withColumn("_lowest", lowest) \
        .filter(F.col("total_sales") == F.col("_lowest")).drop("_lowest")


def weekend_sales_by_year(spark: SparkSession, tables_dir: str,
                          years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Total sales made on Saturdays and Sundays in each chosen year."""
    lines = _wh(spark, tables_dir).sales_lines([year_range(y) for y in years]).filter(
        F.dayofweek("order_date").isin(1, 7))
    return lines.groupBy(F.year("order_date").cast("int").alias("order_year")) \
        .agg(F.sum("sales_amount").cast("long").alias("weekend_sales"))


def subcategory_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subcategory's annual sales beside the previous year's, with change."""
    lines = _wh(spark, tables_dir).sales_lines().filter(
        F.col("order_date").isNotNull() & F.col("subcategory").isNotNull())
    annual = lines.groupBy("subcategory", F.year("order_date").cast("int").alias("order_year")) \
        .agg(F.sum("sales_amount").cast("long").alias("sales_annual"))
    prev = annual.select("subcategory", (F.col("order_year") + 1).alias("order_year"),
                         F.col("sales_annual").alias("sales_prev_year"))
    joined = annual.join(prev, ["subcategory", "order_year"], "left")
    diff = F.col("sales_annual") - F.col("sales_prev_year")
    return joined.select("subcategory", "order_year", "sales_annual", "sales_prev_year",
                         diff.alias("sales_diff"),
                         ratio(diff, F.col("sales_prev_year"), 1).alias("change_factor"))


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products that never appear on a sales line."""
    wh = _wh(spark, tables_dir)
    sold = wh.sales_lines(attributes=()).filter(F.col("product_key").isNotNull()).select("product_key").distinct()
    return wh.dim_products.join(sold, "product_key", "left_anti")


def unsold_subcategories(spark: SparkSession, tables_dir: str,
                         start: dt.date = dt.date(2024, 6, 1),
                         end: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Subcategories of current products with no sale in a date range."""
    wh = _wh(spark, tables_dir)
    sold = wh.sales_lines([(start, end)]).filter(F.col("subcategory").isNotNull()) \
        .select("subcategory").distinct()
    offered = wh.dim_products.filter(F.col("subcategory").isNotNull()).select("subcategory").distinct()
    return offered.join(sold, "subcategory", "left_anti")


SIZED_NAME = r" *- *(S|M|L|XL)\z"


def sized_product_sales_by_year(spark: SparkSession, tables_dir: str,
                                years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Yearly sales of products sold in sizes S, M, L or XL, one column per year."""
    wh = _wh(spark, tables_dir)
    sized = wh.dim_products.filter(F.col("product_name").rlike(SIZED_NAME)) \
        .select("product_key", "product_name")
    lines = wh.sales_lines([year_range(y) for y in years]) \
        .select("product_key", F.year("order_date").alias("y"), "sales_amount")
    joined = sized.join(lines, "product_key", "left")
    cells = [F.coalesce(F.sum(F.when(F.col("y") == y, F.col("sales_amount"))), F.lit(0))
             .cast("long").alias(f"sales_{y}") for y in years]
    return joined.groupBy("product_name").agg(*cells)


def subcategory_monthly_quantity(spark: SparkSession, tables_dir: str,
                                 year: int = DEFAULT_YEAR) -> DataFrame:
    """Units ordered per subcategory in each month of one year, months as columns."""
    lines = _wh(spark, tables_dir).sales_lines([year_range(year)])
    m = F.month("order_date")
    cells = [F.coalesce(F.sum(F.when(m == i, F.col("quantity"))), F.lit(0)).cast("long").alias(n)
             for i, n in enumerate(MONTH_COLUMNS, start=1)]
    return lines.groupBy("subcategory").agg(*cells)


def top_products_by_average_sale(spark: SparkSession, tables_dir: str,
                                 year: int = DEFAULT_YEAR, top: int = 5) -> DataFrame:
    """Top average-sale ranks of product names per category, tied names listed together."""
    lines = _wh(spark, tables_dir).sales_lines([year_range(year)]).filter(
        F.col("category").isNotNull())
    avgs = lines.groupBy("category", "product_name").agg(
        ratio(F.sum("sales_amount"), F.count("sales_amount"), 2).alias("avg_sales")) \
        .filter(F.col("avg_sales").isNotNull())
    ranked = avgs.withColumn("sales_rank", F.dense_rank().over(
        Window.partitionBy("category").orderBy(F.col("avg_sales").desc())))
    return ranked.filter(F.col("sales_rank") <= top).groupBy("category", "sales_rank", "avg_sales") \
        .agg(F.array_join(F.array_sort(F.collect_set("product_name")), ", ").alias("product_names")) \
        .select("category", F.col("sales_rank").cast("int"), "avg_sales", "product_names")


def sales_kpi_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine headline figures as item/value text rows.

    The largest and smallest amounts are scalar subqueries; every figure is
    then one aggregate over the fact, so nothing is collected to the driver.
    """
    lines = _wh(spark, tables_dir).sales_lines()
    hi = lines.agg(F.max("sales_amount")).scalar()
    lo = lines.agg(F.min("sales_amount")).scalar()
    lines = lines.withColumns({"_is_hi": F.col("sales_amount") == hi,
                               "_is_lo": F.col("sales_amount") == lo})
    is_hi = F.col("_is_hi")
    is_lo = F.col("_is_lo")

    def joined_set(cond, col):
        return F.array_join(F.array_sort(F.collect_set(F.when(cond, F.col(col)))), ", ")

    sheet = lines.agg(
        F.sum("sales_amount").alias("revenue"),
        ratio(F.sum("price"), F.count("price"), 2).alias("avg_price"),
        F.sum("quantity").alias("units"),
        F.max(F.when(is_hi, F.col("order_number"))).alias("hi_order"),
        F.max(F.when(is_lo, F.col("order_number"))).alias("lo_order"),
        F.max(F.when(is_hi, F.col("order_date"))).alias("hi_date"),
        F.max(F.when(is_lo, F.col("order_date"))).alias("lo_date"),
        joined_set(is_hi, "category").alias("hi_cat"),
        joined_set(is_lo, "subcategory").alias("lo_sub"))
    items = [
        ("Total Revenue", F.col("revenue").cast("string")),
        ("Average Price", F.format_string("%.2f", F.col("avg_price"))),
        ("Total Units Sold", F.col("units").cast("string")),
        ("Max Sales Order ID", F.col("hi_order")),
        ("Min Sales Order ID", F.col("lo_order")),
        ("Highest Sales Date", F.date_format("hi_date", "yyyy-MM-dd")),
        ("Lowest Sales Date", F.date_format("lo_date", "yyyy-MM-dd")),
        ("Highest Sales Category", F.col("hi_cat")),
        ("Lowest Sales Subcategory", F.col("lo_sub")),
    ]
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("item"), v.alias("value"))
                                  for k, v in items]))
    return sheet.select(stacked.alias("kv")).select("kv.item", "kv.value")


def product_name_dash_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names with the white space around every dash removed."""
    dim = _wh(spark, tables_dir).dim_products
    return dim.select("product_id", F.col("product_name").alias("product_name_before"),
                      F.regexp_replace("product_name", r"[ \t\r\n]*-[ \t\r\n]*", "-")
                      .alias("product_name"))


def profile_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or 'NA' values in every column of the product dimension, in one scan."""
    dim = _wh(spark, tables_dir).dim_products
    string_cols = {f.name for f in dim.schema.fields if f.dataType.simpleString() == "string"}
    counts = dim.agg(*[
        F.count_if(F.col(c).isNull() | (F.col(c) == "NA") if c in string_cols
                   else F.col(c).isNull()).alias(c) for c in dim.columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(c).cast("long").alias("missing"))
                                  for c in dim.columns]))
    return counts.select(stacked.alias("kv")).select("kv.column_name", "kv.missing")


# ------------------------------------------------------------- customers

def customers_buying_whole_category(spark: SparkSession, tables_dir: str,
                                    category: str = "Garden") -> DataFrame:
    """Customers who bought from every subcategory of a category (relational division).

    The required set is counted once; each customer's distinct covered
    subcategories are counted in a grouped aggregate and compared with it.
    """
    wh = _wh(spark, tables_dir)
    products = wh.dim_products.filter((F.col("category") == category) & F.col("subcategory").isNotNull()) \
        .select("product_number", "subcategory")
    required = products.agg(F.count_distinct("subcategory")).scalar()
    # Only the category's lines count, and of those each customer and subcategory once.
    bought = wh.silver_sales.select("sls_cust_id", "sls_prd_key") \
        .join(products, F.col("sls_prd_key") == F.col("product_number")).select("sls_cust_id", "subcategory").distinct()
    customers = wh.dim_customers.select("customer_id", "customer_key")
    covered = bought.groupBy("sls_cust_id").agg(F.count(F.lit(1)).alias("subcategories_bought")) \
        .join(customers, F.col("sls_cust_id") == F.col("customer_id")).select("customer_key", "subcategories_bought")
    return covered.filter((required > 0) & (F.col("subcategories_bought") == required))


CUSTOMER_SALES_LOOKUP = """
SELECT f.order_number, f.order_date, p.product_number, f.quantity, f.sales_amount
FROM {fact} f
JOIN {customers} c ON f.customer_key = c.customer_key
LEFT JOIN {products} p ON f.product_key = p.product_key
WHERE c.customer_id = :customer_id
  AND f.order_date BETWEEN :start_date AND :end_date
"""


def customer_sales_lookup(spark: SparkSession, tables_dir: str, customer_id: int = 11000,
                          start_date: dt.date = dt.date(2019, 1, 1),
                          end_date: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """One customer's sales lines in a date range, through a parameterised query.

    Values are bound to named parameter markers, never formatted into the SQL
    text, so no argument can change the query.
    """
    wh = _wh(spark, tables_dir)
    # The customer and the dates also limit the scan of the raw lines.
    own = wh.silver_sales_between([(start_date, end_date)]).filter(F.col("sls_cust_id") == int(customer_id))
    fact = warehouse.gold_fact_sales(own, wh.dim_products, wh.dim_customers)
    return spark.sql(CUSTOMER_SALES_LOOKUP,
                     args={"customer_id": int(customer_id), "start_date": start_date,
                           "end_date": end_date},
                     fact=fact, customers=wh.dim_customers, products=wh.dim_products)


def _buyers_in(wh: Warehouse, year: int) -> DataFrame:
    return wh.silver_sales_between([year_range(year)]).select("sls_cust_id").distinct()


def buyers_in_both_years(spark: SparkSession, tables_dir: str, year_a: int = 2023,
                         year_b: int = 2024) -> DataFrame:
    """Customers who ordered in both of two years."""
    wh = _wh(spark, tables_dir)
    return _buyers_in(wh, year_a).intersect(_buyers_in(wh, year_b))


def buyers_lost_next_year(spark: SparkSession, tables_dir: str, year_a: int = 2023,
                          year_b: int = 2024) -> DataFrame:
    """Customers who ordered in one year but not in the other."""
    wh = _wh(spark, tables_dir)
    return _buyers_in(wh, year_a).subtract(_buyers_in(wh, year_b))


def products_costlier_than_all(spark: SparkSession, tables_dir: str, category_a: str = "Tools",
                               category_b: str = "Garden") -> DataFrame:
    """Products of one category costlier than every product of another ('> ALL').

    The other category is reduced to (count, NULL count, max) in one scalar
    subquery; no product pairs are formed.
    """
    dim = _wh(spark, tables_dir).dim_products
    b = dim.filter(F.col("category") == category_b).select(F.struct(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("cost").isNull()).alias("nulls"),
        F.max("cost").alias("top"))).scalar()
    qualifies = (b["n"] == 0) | (
        F.col("cost").isNotNull() & (b["nulls"] == 0) & (F.col("cost") > b["top"]))
    return dim.filter((F.col("category") == category_a) & qualifies) \
        .select("product_id", "product_name", "cost")


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: first and last order, number of orders, lines, sales and first product.

    Lines are combined per (customer id, order), then per customer id, and
    only that per-customer result is joined to the customer dimension for its
    surrogate key: the join carries customers, not sales lines.  Each id
    occurs once in the dimension, so grouping by id equals grouping by key.
    """
    wh = _wh(spark, tables_dir)
    lines = wh.sales_lines(customer_id=True).filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    first_line = F.struct(F.col("order_date"), F.col("product_number").isNull().alias("_none"),
                          F.col("product_number"))
    per_order = lines.groupBy("customer_id", "order_number").agg(
        F.min("order_date").alias("_first_date"), F.max("order_date").alias("_last_date"),
        F.count(F.lit(1)).alias("_lines"), F.sum("sales_amount").alias("_sales"),
        F.min(first_line).alias("_first"))
    per_customer = per_order.groupBy("customer_id").agg(
        F.min("_first_date").alias("first_order_date"),
        F.max("_last_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.sum("_sales").cast("long").alias("total_sales"),
        F.min("_first").alias("_first"))
    keys = wh.dim_customers.select("customer_id", "customer_key")
    return per_customer.join(keys, "customer_id").select(
        "customer_key", "first_order_date", "last_order_date", "orders", "lines",
        "total_sales", F.col("_first.product_number").alias("first_product_number"))


def age_band(age: Column) -> Column:
    return (F.when(age.isNull(), "unknown").when(age < 30, "under 30").when(age < 45, "30-44")
            .when(age < 60, "45-59").otherwise("60 and over"))


def sales_by_country_and_age(spark: SparkSession, tables_dir: str,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Sales by country, gender and age band with country subtotals and a grand total.

    Sales are summed per customer id before the customer attributes are
    joined, so the join and the rollup see one row per customer.
    """
    wh = _wh(spark, tables_dir)
    cust = wh.dim_customers.select(
        "customer_id", "customer_key",
        F.coalesce("country", F.lit("NA")).alias("country"),
        "gender",
        age_band(age_years("birthdate", F.lit(as_of))).alias("age_band"))
    per_customer = wh.sales_lines(attributes=(), customer_id=True).groupBy("customer_id").agg(
        F.sum("sales_amount").alias("_sales"))
    joined = per_customer.join(cust, "customer_id")
    rolled = joined.rollup("country", "gender", "age_band").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.sum("_sales").cast("long").alias("sales"),
        F.grouping_id().alias("_gid"))
    everything = F.lit("ALL")
    return rolled.filter(F.col("_gid").isin(0, 3, 7)).select(
        F.when(F.col("_gid") == 7, everything).otherwise(F.col("country")).alias("country"),
        F.when(F.col("_gid") >= 3, everything).otherwise(F.col("gender")).alias("gender"),
        F.when(F.col("_gid") >= 3, everything).otherwise(F.col("age_band")).alias("age_band"),
        "customers", "sales")


def product_revenue_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products ranked by revenue within their category, three ways."""
    wh = _wh(spark, tables_dir)
    revenue = wh.sales_lines(attributes=()).groupBy("product_key").agg(F.sum("sales_amount").alias("r"))
    dim = wh.dim_products.filter(F.col("category").isNotNull()) \
        .select("product_key", "category", "product_number")
    rev = dim.join(revenue, "product_key", "left") \
        .select("category", "product_number", F.coalesce("r", F.lit(0)).cast("long").alias("revenue"))
    by_revenue = Window.partitionBy("category").orderBy(F.col("revenue").desc())
    return rev.select(
        "category", "product_number", "revenue",
        F.row_number().over(Window.partitionBy("category").orderBy(
            F.col("revenue").desc(), F.col("product_number").asc())).alias("row_num"),
        F.rank().over(by_revenue).alias("revenue_rank"),
        F.dense_rank().over(by_revenue).alias("dense_revenue_rank"))


# ------------------------------------------------------------- exact and approximate statistics

def subcategory_median_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median line sales amount per subcategory."""
    lines = _wh(spark, tables_dir).sales_lines()
    med = exact_median_by(lines, "subcategory", "sales_amount", "median_sales")
    return med.select("subcategory", F.col("lines").cast("long"),
                      F.col("median_sales").cast("double"))


def approx_subcategory_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line sales per subcategory.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges the
    sketches across partitions; with accuracy 10000 the rank error is at most
    n / 10000, well inside one percent.
    """
    lines = _wh(spark, tables_dir).sales_lines().filter(F.col("sales_amount").isNotNull())
    q = F.percentile_approx("sales_amount", [0.5, 0.9], accuracy)
    return lines.groupBy("subcategory").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")) \
        .select("subcategory", "lines", F.col("_q")[0].cast("int").alias("p50"),
                F.col("_q")[1].cast("int").alias("p90"))


def approx_monthly_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per month with a HyperLogLog++ sketch."""
    sales = _wh(spark, tables_dir).silver_sales.filter(F.col("sls_order_dt").isNotNull())
    return sales.groupBy(first_of_month("sls_order_dt").alias("sales_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("sls_cust_id", rsd).alias("approx_customers"))


def sample_orders(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of ``n`` distinct order numbers.

    Orders are ranked by a seeded 64-bit hash and the ``n`` smallest kept: a
    random permutation that depends only on the seed and the order number, so
    the same seed on the same table gives the same sample.  Spark plans it as a
    per-partition top-n followed by a merge of ``n`` rows per partition.
    """
    orders = _wh(spark, tables_dir).raw.crm_sales_details.select("sls_ord_num").distinct()
    return orders.orderBy(F.xxhash64(F.lit(seed), "sls_ord_num"), "sls_ord_num").limit(n)


def shipping_lead_time_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from order to shipment per order month, with lines shipped after their due date."""
    sales = _wh(spark, tables_dir).silver_sales.filter(
        F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return sales.groupBy(first_of_month("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        ratio(F.sum(days), F.count(days), 2).alias("avg_ship_days"),
        F.max(days).alias("max_ship_days"),
        F.count_if(F.col("sls_due_dt").isNotNull() & (F.col("sls_due_dt") < F.col("sls_ship_dt")))
        .alias("late_lines"))


def check_orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed sales lines whose product or customer has no cleansed master row."""
    wh = _wh(spark, tables_dir)
    prods = wh.silver_products.select(F.col("prd_key").alias("_pk")).distinct() \
        .withColumn("_has_p", F.lit(True))
    custs = wh.silver_customers.select(F.col("cust_id").alias("_ck")).distinct() \
        .withColumn("_has_c", F.lit(True))
    s = wh.silver_sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id")
    joined = s.join(prods, s.sls_prd_key == F.col("_pk"), "left") \
        .join(custs, s.sls_cust_id == F.col("_ck"), "left")
    no_p = F.col("_has_p").isNull()
    no_c = F.col("_has_c").isNull()
    missing = F.when(no_p & no_c, "both").when(no_p, "product").when(no_c, "customer")
    return joined.select("sls_ord_num", "sls_prd_key", "sls_cust_id", missing.alias("missing")) \
        .filter(F.col("missing").isNotNull())


# ------------------------------------------------------------- baskets, runs and cohorts

def basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in which each unordered pair of different products was bought together.

    Lines are first reduced to distinct (order, product), then joined to
    themselves on the order with ``a < b``, so each pair appears once per
    order.  The output is itself one row per co-bought pair; an unusually
    large order is split across tasks by adaptive execution's skew-join
    handling rather than expanded in one task.
    """
    lines = _wh(spark, tables_dir).raw.crm_sales_details \
        .select("sls_ord_num", "sls_prd_key").distinct()
    a = lines.select(F.col("sls_ord_num").alias("_o"), F.col("sls_prd_key").alias("product_a"))
    b = lines.select(F.col("sls_ord_num").alias("_o2"), F.col("sls_prd_key").alias("product_b"))
    pairs = a.join(b, (a._o == b._o2) & (a.product_a < b.product_b))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


def repeat_product_runs(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Runs of at least ``n`` consecutive lines in which a customer bought the same product.

    Each customer's lines are cut into one chunk per order date, so a customer
    with a large share of all lines is spread over many tasks; runs that cross
    from one date to the next are stitched (``chunked_runs``).  Lines are dealt
    out by customer and date before repeated ones are dropped, so they move once.
    """
    lines = _wh(spark, tables_dir).silver_sales.filter(F.col("sls_order_dt").isNotNull()) \
        .drop("dwh_create_date").repartition("sls_cust_id", "sls_order_dt").distinct()
    order = ["sls_order_dt", "sls_ord_num", "sls_prd_key"]
    runs = chunked_runs(lines, "sls_cust_id", "sls_order_dt", order, "sls_prd_key", least=n)
    return runs.select(
        "sls_cust_id", "sls_prd_key", F.col("_first.sls_ord_num").alias("first_order"),
        F.col("_last.sls_ord_num").alias("last_order"), F.col("_first.sls_order_dt").alias("first_date"),
        F.col("_last.sls_order_dt").alias("last_date"), "run_length")


def customer_purchase_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention of buying customers grouped by the month of their first order."""
    lines = _wh(spark, tables_dir).silver_sales.filter(
        F.col("sls_order_dt").isNotNull() & (F.col("sls_cust_id") != 0))
    months = lines.select("sls_cust_id", calendar_month_index("sls_order_dt").alias("_m")).distinct()
    cohorts = months.withColumn("_c", F.min("_m").over(Window.partitionBy("sls_cust_id")))
    periods = cohorts.select(
        "sls_cust_id",
        F.make_date((F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"), F.lit(1))
        .alias("cohort_month"),
        (F.col("_m") - F.col("_c")).cast("int").alias("period"))
    ret = retention(periods, "sls_cust_id", ["cohort_month"], digits=2, factor=100)
    return ret.select("cohort_month", "period", F.col("cohort_retained").alias("customers"),
                      "cohort_size", "pct_retained")


# ------------------------------------------------------------- catalog text and calendar

def product_versions_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's version ids handed out again in reverse order within the product.

    The first version (by id) takes the id of the last, the second that of
    the one before the last, and so on: two row numbers per product, matched
    by a join on the mirrored position.
    """
    raw = _wh(spark, tables_dir).raw.crm_prd_info.select("prd_key", "prd_id")
    asc = Window.partitionBy("prd_key").orderBy(F.col("prd_id").asc())
    desc = Window.partitionBy("prd_key").orderBy(F.col("prd_id").desc())
    ranked = raw.select("prd_key", "prd_id", F.row_number().over(asc).alias("_a"),
                        F.row_number().over(desc).alias("_d"))
    mirror = ranked.select(F.col("prd_key").alias("_k"), F.col("_d").alias("_pos"),
                           F.col("prd_id").alias("new_prd_id"))
    return ranked.join(mirror, (ranked.prd_key == mirror._k) & (ranked._a == mirror._pos)) \
        .select("prd_key", "prd_id", "new_prd_id")


def product_name_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word of each current product name, with its position (1 = first)."""
    dim = _wh(spark, tables_dir).dim_products.filter(F.col("product_name").isNotNull())
    words = F.filter(F.split(F.trim("product_name"), " +"), lambda w: w != "")
    return dim.select("product_id", F.posexplode(words).alias("_pos", "word")).select(
        "product_id", (F.col("_pos") + 1).cast("int").alias("position"), "word")


def order_date_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar attributes of every date on which a valid order was placed.

    Day of week counts Sunday as 1; weekday counts Monday as 0.  The month
    shift clamps to the month end (31 January plus one month is the last day
    of February); the ship interval is the mean time from order to shipment.
    """
    sales = _wh(spark, tables_dir).silver_sales.filter(F.col("sls_order_dt").isNotNull())
    per_day = sales.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.datediff("sls_ship_dt", "sls_order_dt")).alias("_ship_days"))
    d = F.col("order_date")
    return per_day.select(
        "order_date", "lines",
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), F.dayofweek(d).alias("day_of_week"),
        F.weekday(d).alias("weekday"), F.dayofyear(d).alias("day_of_year"),
        F.date_format(d, "EEEE").alias("day_name"), F.date_format(d, "MMMM").alias("month_name"),
        F.last_day(d).alias("month_end"), F.add_months(d, 1).alias("next_month"),
        F.date_sub(d, F.weekday(d)).alias("week_start"),
        F.datediff(F.last_day(d), d).alias("days_to_month_end"),
        (F.floor(F.year(d) / 100) + 1).cast("int").alias("century"),
        F.date_format(d, "EEEE MMMM d yyyy").alias("long_text"),
        F.round("_ship_days", 2).alias("avg_ship_days"))


def order_watchlist(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 12, 31),
                    recent_days: int = 30) -> DataFrame:
    """Sales lines that are overdue on a day, or were ordered in the ``recent_days`` before it."""
    day = F.lit(as_of)
    shipped_later = F.col("sls_ship_dt").isNull() | (F.col("sls_ship_dt") > day)
    overdue = F.coalesce((F.col("sls_due_dt") < day) & shipped_later, F.lit(False))
    recent = F.coalesce(F.col("sls_order_dt").between(F.date_sub(day, recent_days), day), F.lit(False))
    return _wh(spark, tables_dir).silver_sales.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_due_dt",
        overdue.alias("overdue"), recent.alias("recent"),
        F.when(overdue, F.datediff(day, "sls_due_dt")).alias("days_overdue")).filter("overdue OR recent")


def repair_shipping_dates(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Set missing shipping dates, and those before the order, to the due date in the stored sales table."""
    store = TableStore(spark, store_dir or scratch_path(spark, "silver"))
    lines = store.ensure("crm_sales_details", _wh(spark, tables_dir).silver_sales)
    wrong = F.col("sls_ship_dt").isNull() | F.coalesce(F.col("sls_ship_dt") < F.col("sls_order_dt"), F.lit(False))
    return store.replace("crm_sales_details", set_where(lines, wrong, {"sls_ship_dt": F.col("sls_due_dt")}))
