"""Quality checks on the raw warehouse sources, run before cleansing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.quality import (
    hidden_characters,
    key_problems,
    rule_counts,
    table_shape,
    union_all,
    value_domains,
)
from stratum.plans.warehouse import DEFAULT_AS_OF, silver_erp_customers, silver_erp_locations
from stratum.operators.profiles import merge_profiles, profile_columns
from stratum.sources.store import TableStore
from stratum.sources.tables import PROJECT_TABLES, WAREHOUSE_SOURCES, Tables

# Business keys of the raw sources.
SOURCE_KEYS = (
    ("crm_cust_info", "cust_id"),
    ("crm_prd_info", "prd_id"),
    ("erp_cust_az12", "cid"),
    ("erp_loc_a101", "cid"),
    ("erp_px_cat_g1v2", "id"),
)
# Coded columns whose raw spellings the mapping rules must cover.
CODED_COLUMNS = (
    ("crm_cust_info", ("cust_marital_status", "cust_gender")),
    ("crm_prd_info", ("prd_line",)),
    ("erp_cust_az12", ("gen",)),
    ("erp_loc_a101", ("cntry",)),
    ("erp_px_cat_g1v2", ("maintenance",)),
)
# Product lines the cleansing rules know.
PRODUCT_LINES = ("M", "R", "S", "T")
OLDEST_BIRTHDATE = dt.date(1924, 1, 1)


def check_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values of the raw sources that are repeated, NULL or blank."""
    t = Tables(spark, tables_dir)
    return union_all([key_problems(t.get(name), name, key) for name, key in SOURCE_KEYS])


def check_unwanted_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values with edge spaces or control characters in the six raw sources."""
    t = Tables(spark, tables_dir)
    return union_all([hidden_characters(t.get(name), name) for name in WAREHOUSE_SOURCES])


def check_code_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw values, with counts, of the coded columns."""
    t = Tables(spark, tables_dir)
    return union_all([value_domains(t.get(name), name, cols) for name, cols in CODED_COLUMNS])


def _bad_date(c: str) -> F.Column:
    v = F.col(c)
    return (v.isNull() | (v <= 0) | (F.length(v.cast("string")) != 8)
            | (v < 19000101) | (v > 20500101))


def check_sales_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales lines breaking each date and amount rule."""
    sales = Tables(spark, tables_dir).crm_sales_details
    good = ~_bad_date("sls_order_dt")
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return rule_counts(sales, {
        "bad_order_date": _bad_date("sls_order_dt"),
        "bad_ship_date": _bad_date("sls_ship_dt"),
        "bad_due_date": _bad_date("sls_due_dt"),
        "order_after_ship": good & ~_bad_date("sls_ship_dt") & (F.col("sls_order_dt") > F.col("sls_ship_dt")),
        "order_after_due": good & ~_bad_date("sls_due_dt") & (F.col("sls_order_dt") > F.col("sls_due_dt")),
        "sales_mismatch": s.isNull() | (s <= 0) | q.isNull() | p.isNull() | (s != F.try_multiply(q, p))
        | F.try_multiply(q, p).isNull(),
        "bad_quantity": q.isNull() | (q <= 0),
        "bad_price": p.isNull() | (p <= 0),
    })


def check_product_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product rows with a bad cost, an end before the start, an unknown category or line."""
    t = Tables(spark, tables_dir)
    cats = t.erp_px_cat_g1v2.select(F.col("id").alias("_cat"), F.lit(True).alias("_known"))
    prd = t.crm_prd_info.withColumn(
        "_cat_id", F.replace(F.substring("prd_key", 1, 5), F.lit("-"), F.lit("_")))
    prd = prd.join(cats, prd._cat_id == cats._cat, "left")
    line = F.upper(F.trim("prd_line"))
    return rule_counts(prd, {
        "bad_cost": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
        "end_before_start": F.col("prd_end_date").isNotNull() & (F.col("prd_end_date") < F.col("prd_start_dt")),
        "unknown_category": F.col("_known").isNull(),
        "bad_line": line.isNull() | ~line.isin(*PRODUCT_LINES),
    })


def check_birthdates(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ERP birth dates that are missing, implausibly old or in the future."""
    b = F.col("bdate")
    return rule_counts(Tables(spark, tables_dir).erp_cust_az12, {
        "missing": b.isNull(),
        "too_old": b < F.lit(OLDEST_BIRTHDATE),
        "future": b > F.lit(as_of),
    })


def profile_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and column types of each raw table."""
    t = Tables(spark, tables_dir)
    return union_all([table_shape(t.get(name), name) for name in PROJECT_TABLES])


def reconcile_customer_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer numbers that at least one of the three customer sources lacks, and which sources have them."""
    raw = Tables(spark, tables_dir)
    sources = {
        "in_crm": raw.crm_cust_info.select(F.col("cust_key").alias("customer_number")),
        "in_erp_customers": silver_erp_customers(raw.erp_cust_az12).select(F.col("cid").alias("customer_number")),
        "in_erp_locations": silver_erp_locations(raw.erp_loc_a101).select(F.col("cid").alias("customer_number")),
    }
    found = union_all([df.select("customer_number", *[F.lit(name == flag).alias(flag) for flag in sources])
                       for name, df in sources.items()])
    flags = found.filter("customer_number IS NOT NULL").groupBy("customer_number").agg(
        *[F.max(flag).alias(flag) for flag in sources])
    return flags.filter("NOT (in_crm AND in_erp_customers AND in_erp_locations)")


def store_profile(store: TableStore, delivery: DataFrame, batch: str) -> None:
    """Profile the columns of one delivery of a table; profiling it again replaces its profile."""
    store.replace_batches("column_profiles", profile_columns(delivery).withColumn("batch", F.lit(batch)))


def merged_profile(store: TableStore) -> DataFrame:
    """The profile of a whole table from the stored profiles of its deliveries; no delivery is read."""
    return merge_profiles(store.read("column_profiles"))
