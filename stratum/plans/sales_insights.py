"""What the sales lines say about margins, products and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import calendar_month_index
from stratum.operators.cohorts import retention, with_first_seen
from stratum.operators.keys import running_total
from stratum.operators.resampling import mean_ranges
from stratum.operators.temporal import join_valid_version
from stratum.plans.warehouse import StoredGold, Warehouse, warehouse_of
from stratum.plans.warehouse_build import build_warehouse, in_parallel
from stratum.session import reliable_checkpoint, scratch_path
from stratum.sources.store import TableStore


def monthly_product_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, cost and margin per category, at the cost each product had on the order date.

    Lines without a known cost, quantity or amount are counted but take no part in the sums.
    """
    wh = Warehouse(spark, tables_dir)
    lines = wh.silver_sales.filter("sls_order_dt IS NOT NULL").select("sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity")
    costed = join_valid_version(lines, "sls_prd_key", "sls_order_dt", wh.silver_products, "prd_key", "prd_start_dt",
                                order=["prd_id"], keep=["cat_id", "prd_cost"])
    sales, cost = F.col("sls_sales").cast("long"), F.col("sls_quantity").cast("long") * F.col("prd_cost")
    known = cost.isNotNull() & sales.isNotNull()
    per_category_id = costed.groupBy(F.trunc("sls_order_dt", "month").alias("order_month"), "cat_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(known).alias("costed_lines"),
        F.sum(F.when(known, sales)).alias("sales"), F.sum(F.when(known, cost)).alias("cost"))
    categories = wh.silver_categories.select(F.col("id").alias("cat_id"), F.col("cat").alias("category"))
    totals = per_category_id.join(categories, "cat_id", "left").groupBy("order_month", "category").agg(
        *[F.sum(c).alias(c) for c in ("lines", "costed_lines", "sales", "cost")])
    return totals.select("order_month", "category", "lines", "costed_lines", "sales", "cost",
                         (F.col("sales") - F.col("cost")).alias("margin"))


def product_revenue_classes(spark: SparkSession, tables_dir: str, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Products in classes A, B and C by the share of all revenue that better-selling products already bring.

    Products with the same revenue share their running total and their class.
    """
    wh = warehouse_of(spark, tables_dir)
    sold = wh.sales_lines(attributes=()).groupBy("product_key").agg(F.sum("sales_amount").alias("revenue"))
    products = wh.dim_products.select("product_key", "product_id", "product_number").join(sold, "product_key", "left").select(
        "product_id", "product_number", F.coalesce("revenue", F.lit(0)).alias("revenue"))
    earning = products.filter("revenue > 0").groupBy(F.col("revenue").alias("_revenue")).agg(F.sum("revenue").alias("_tied"))
    summed = running_total(earning, [F.desc("_revenue")], "_tied", "_upto")
    total = F.coalesce(summed.select(F.sum("_tied")).scalar(), F.lit(0))
    better = 100 * (F.col("_upto") - F.col("_tied"))
    return products.join(summed, F.col("revenue") == F.col("_revenue"), "left").select(
        "product_id", "product_number", "revenue", F.coalesce("_upto", total).alias("cumulative_revenue"),
        F.when(better < a_percent * total, "A").when(better < b_percent * total, "B").otherwise("C").alias("revenue_class"))


def category_mean_sale_range(spark: SparkSession, tables_dir: str, resamples: int = 1000, seed: int = 42) -> DataFrame:
    """Mean sale per category and the range it lies in with 95 percent confidence."""
    lines = warehouse_of(spark, tables_dir).sales_lines(attributes=("category",))
    return mean_ranges(lines, "category", "sales_amount", resamples, seed=seed).withColumnRenamed("mean", "mean_sale")


def customer_retention_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention of buying customers per country, counted from each customer's first order."""
    wh = warehouse_of(spark, tables_dir)
    lines = wh.fact_sales.filter("customer_key IS NOT NULL AND order_date IS NOT NULL")
    months = lines.select("customer_key", calendar_month_index("order_date").alias("month")).distinct()
    since_first = with_first_seen(months, "customer_key", "month")
    countries = wh.dim_customers.select("customer_key", "country")
    periods = since_first.join(countries, "customer_key").select(
        "country", "customer_key", (F.col("month") - F.col("first_seen")).cast("int").alias("period"))
    return retention(periods, "customer_key", ["country"], digits=2, factor=100).select(
        "country", "period", F.col("cohort_retained").alias("customers"), "cohort_size", "pct_retained")


def gold_dim_dates(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the date dimension: every day of the years with orders, with its attributes and orders."""
    day = F.col("calendar_date")
    sold = (Warehouse(spark, tables_dir).silver_sales.filter("sls_order_dt IS NOT NULL")
            .groupBy(F.col("sls_order_dt").alias("order_date")).agg(F.count_distinct("sls_ord_num").alias("orders")))
    year_start, year_end = F.trunc(F.min("order_date"), "year"), F.date_sub(F.add_months(F.trunc(F.max("order_date"), "year"), 12), 1)
    days = sold.agg(year_start.alias("first"), year_end.alias("last")).filter("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("calendar_date"))
    # One row per day: the calendar bounds this window, not the number of orders.
    earlier = Window.orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = days.join(sold, day == F.col("order_date"), "left").select(
        "calendar_date", F.year(day).alias("calendar_year"), F.quarter(day).alias("quarter_number"), F.month(day).alias("month_number"),
        F.date_format(day, "MMMM").alias("month_name"), F.dayofmonth(day).alias("day_of_month"), F.date_format(day, "EEEE").alias("day_name"),
        F.dayofweek(day).isin(1, 7).alias("is_weekend"), F.coalesce("orders", F.lit(0)).alias("orders"),
        F.max("order_date").over(earlier).alias("previous_order_date"))
    return TableStore(spark, store_dir or scratch_path(spark, "gold")).replace("dim_dates", dates)


def sales_quality_gate(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store sound sales lines as ``sales_accepted`` and the others, with all reasons, as ``sales_quarantine``.

    Every silver line goes to exactly one of the two tables.  Returns the quarantine.
    """
    wh = Warehouse(spark, tables_dir)
    products = wh.silver_products.select(F.col("prd_key").alias("_product")).distinct()
    customers = wh.silver_customers.select(F.col("cust_id").alias("_customer")).distinct()
    lines = (wh.silver_sales.join(products, F.col("sls_prd_key") == F.col("_product"), "left")
             .join(customers, F.col("sls_cust_id") == F.col("_customer"), "left"))
    late = F.coalesce(F.col("sls_order_dt") > F.col("sls_ship_dt"), F.lit(False)) | F.coalesce(
        F.col("sls_order_dt") > F.col("sls_due_dt"), F.lit(False))
    rules = {"no order date": F.col("sls_order_dt").isNull(), "date order": late,
             "amount": F.coalesce(F.col("sls_sales") <= 0, F.lit(True)),
             "product": F.col("_product").isNull(), "customer": F.col("_customer").isNull()}
    judged = lines.withColumn("reasons", F.concat_ws(", ", *[F.when(broken, name) for name, broken in rules.items()]))
    store = TableStore(spark, store_dir or scratch_path(spark, "quality-gate"))
    tables = in_parallel({
        "accepted": lambda: store.replace("sales_accepted", judged.filter("reasons = ''").select(*wh.silver_sales.columns)),
        "held": lambda: store.replace("sales_quarantine", judged.filter("reasons != ''").select(
            "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales", "reasons"))})
    return tables["held"]


def score_by_rank(rows: DataFrame, value: str, out: str, scores: int = 5) -> DataFrame:
    """Add ``out``: 1 for the rows with the lowest values up to ``scores`` for the highest, equal values alike.

    It is 1 plus ``scores`` times the share of rows with a strictly lower value, rounded down.
    """
    counts = rows.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = running_total(counts, ["_value"], "_rows", "_upto")
    total = ranked.select(F.sum("_rows")).scalar()
    score = 1 + F.floor(scores * (F.col("_upto") - F.col("_rows")) / total)
    return rows.join(ranked.select("_value", score.cast("int").alias(out)), F.col(value) == F.col("_value")).drop("_value")


def score_customers(gold: Warehouse) -> DataFrame:
    """How recently, how often and for how much each customer bought, with a score from 1 to 5 for each."""
    bought = gold.fact_sales.filter("customer_key IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_key").agg(
        F.max("order_date").alias("last_order_date"), F.count_distinct("order_number").alias("orders"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("sales"))
    scored = reliable_checkpoint(bought.join(gold.dim_customers.select("customer_key", "customer_id"), "customer_key"))
    for value, score in (("last_order_date", "recency_score"), ("orders", "frequency_score"), ("sales", "value_score")):
        scored = score_by_rank(scored, value, score)
    return scored.select("customer_id", "last_order_date", "orders", "sales", "recency_score", "frequency_score", "value_score")


def customer_value_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the warehouse, then score its customers from the stored gold tables alone."""
    root = (out_dir or scratch_path(spark, "warehouse")).rstrip("/")
    build_warehouse(spark, tables_dir, out_dir=root)
    return score_customers(StoredGold(spark, f"{root}/gold"))
