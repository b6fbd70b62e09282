"""Building the warehouse layers as stored tables: bronze, silver, gold, and merges.

Every table is written with ``TableStore.replace``: a new version is written
in full and then swapped in, so a rerun, or a run after one stopped part way,
leaves exactly the tables a clean run leaves.  Row counts are read back from
the stored tables, which Parquet answers from file footers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.quality import union_all
from stratum.plans.warehouse import (
    DEFAULT_AS_OF,
    DEFAULT_LOAD_TS,
    Warehouse,
    gold_dim_customers,
    gold_dim_products,
    gold_fact_sales,
    silver_crm_customers,
)
from stratum.session import scratch_path
from stratum.sources.delimited import REJECTED, read_csv_lenient
from stratum.sources.store import TableStore
from stratum.sources.tables import WAREHOUSE_SOURCES, Tables

# Declared schemas of the six raw sources, as the CRM and ERP exports define them.
SOURCE_SCHEMAS = {
    "crm_cust_info": "cust_id bigint, cust_key string, cust_firstname string, cust_lastname string, "
                     "cust_marital_status string, cust_gender string, cust_create_date date",
    "crm_prd_info": "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                    "prd_start_dt timestamp_ntz, prd_end_date timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
                         "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}
TASK_LINES = 500_000  # sales lines whose distinct orders or customers one task collects in memory


def in_parallel(tasks: Mapping[str, Callable[[], DataFrame]], workers: int = 6) -> dict[str, DataFrame]:
    """Run independent table writes as concurrent Spark jobs; results keyed like ``tasks``.

    The writes of one layer do not depend on each other, so submitting them
    from a few driver threads lets their stages share the executors instead
    of running one small job after another.  The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=min(workers, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _count(df: DataFrame, **labels) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], F.col("_n"))


def load_bronze(spark: SparkSession, files: Mapping[str, str], store: TableStore) -> DataFrame:
    """Load each raw CSV export into its bronze table, tolerating bad values.

    Each file is read with its declared schema; a field that does not parse
    becomes NULL and the row's raw text is kept in ``_rejected_record``.  The
    bronze tables replace earlier ones.  Returns rows loaded and bad rows per
    source, counted from the stored tables.
    """
    stored = in_parallel({
        name: (lambda n=name, p=path: store.replace(n, read_csv_lenient(spark, p, SOURCE_SCHEMAS[n])))
        for name, path in files.items()})
    counts = [df.agg(F.count(F.lit(1)).alias("rows_loaded"), F.count(REJECTED).alias("bad_rows"))
              .select(F.lit(name).alias("source"), "*") for name, df in stored.items()]
    return union_all(counts)


def write_silver(wh: Warehouse, store: TableStore) -> DataFrame:
    """Replace the six silver tables of ``wh`` in ``store``; rows written per table."""
    stored = in_parallel({name: (lambda n=name, d=df: store.replace(n, d))
                          for name, df in wh.silver_tables().items()})
    return union_all([_count(df, table_name=name).withColumnRenamed("_n", "rows_written")
                      for name, df in stored.items()])


def load_silver_layer(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                      load_ts: dt.datetime = DEFAULT_LOAD_TS, store_dir: str | None = None) -> DataFrame:
    """Rebuild all six silver tables from the bronze tables in ``tables_dir``."""
    store = TableStore(spark, store_dir or scratch_path(spark, "silver"))
    return write_silver(Warehouse(spark, tables_dir, as_of, load_ts), store)


def build_warehouse(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    load_ts: dt.datetime = DEFAULT_LOAD_TS, out_dir: str | None = None) -> DataFrame:
    """Raw sources -> bronze -> silver -> gold, each layer stored; row counts per table.

    Silver is built from the stored bronze tables and gold from the stored
    silver tables, so every layer is read back from what was committed.  The
    fact is keyed against the stored dimensions, which keeps its surrogate
    keys consistent with the dimension tables that are published.
    """
    root = (out_dir or scratch_path(spark, "warehouse")).rstrip("/")
    bronze = TableStore(spark, f"{root}/bronze")
    silver = TableStore(spark, f"{root}/silver")
    gold = TableStore(spark, f"{root}/gold")
    raw = Tables(spark, tables_dir)
    counts = []
    stored = in_parallel({name: (lambda n=name: bronze.replace(n, raw.get(n))) for name in WAREHOUSE_SOURCES})
    counts += [_count(df, layer="bronze", table_name=name) for name, df in stored.items()]
    wh = Warehouse(spark, bronze.root, as_of, load_ts)
    stored = in_parallel({name: (lambda n=name, d=df: silver.replace(n, d))
                          for name, df in wh.silver_tables().items()})
    counts += [_count(df, layer="silver", table_name=name) for name, df in stored.items()]
    s = Tables(spark, silver.root)
    dims = in_parallel({
        "dim_customers": lambda: gold.replace("dim_customers", gold_dim_customers(
            s.crm_cust_info, s.erp_cust_az12, s.erp_loc_a101)),
        "dim_products": lambda: gold.replace("dim_products", gold_dim_products(
            s.crm_prd_info, s.erp_px_cat_g1v2)),
    })
    dim_c, dim_p = dims["dim_customers"], dims["dim_products"]
    fact = gold.replace("fact_sales", gold_fact_sales(s.crm_sales_details, dim_p, dim_c))
    for name, df in (("dim_customers", dim_c), ("dim_products", dim_p), ("fact_sales", fact)):
        counts.append(_count(df, layer="gold", table_name=name))
    return union_all(counts).withColumnRenamed("_n", "row_count")


def monthly_sales(gold: TableStore) -> DataFrame:
    """Stored sales lines by month, product category and customer country, with distinct orders and customers.

    A missing order date, category or country is a group of its own.  Lines are dealt to tasks by what is counted
    before they are grouped, so that no task holds the orders or customers of more than about ``TASK_LINES`` lines.
    """
    groups = ["order_month", "category", "country"]
    lines = (gold.read("fact_sales").withColumn("order_month", F.trunc("order_date", "month"))
             .join(gold.read("dim_products").select("product_key", "category"), "product_key", "left")
             .join(gold.read("dim_customers").select("customer_key", "country"), "customer_key", "left"))
    tasks = gold.read("fact_sales").count() // TASK_LINES + 1

    def dealt_by(key: str, *values: str) -> DataFrame:
        return lines.select(*groups, key, *values).repartition(tasks, *groups, key).groupBy(*groups, key)

    orders = dealt_by("order_number", "quantity", "sales_amount").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("sales_amount").alias("sales"))
    customers = dealt_by("customer_key").agg(F.lit(None).cast("long").alias("lines"))
    return orders.unionByName(customers, allowMissingColumns=True).groupBy(*groups).agg(
        F.count("order_number").alias("orders"), F.count("customer_key").alias("customers"),
        *(F.sum(name).alias(name) for name in ("lines", "units", "sales")))


def publish_sales_mart(gold: TableStore) -> DataFrame:
    """Store the monthly sales by product category and customer country, from the stored gold tables alone."""
    return gold.replace("sales_mart", monthly_sales(gold))


def gold_sales_mart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the warehouse, then publish its monthly sales mart."""
    root = (out_dir or scratch_path(spark, "warehouse")).rstrip("/")
    build_warehouse(spark, tables_dir, out_dir=root)
    return publish_sales_mart(TableStore(spark, f"{root}/gold"))


def merge_customers(stored: DataFrame, batch_silver: DataFrame) -> DataFrame:
    """Merge cleansed batch rows into the stored silver customers by cust_id.

    A stored row is replaced only by a batch row with a strictly later create
    date (a stored NULL date counts as older), or the batch row is a new
    customer.  Merging the same batch again changes nothing.
    """
    s = stored.alias("s")
    b = batch_silver.alias("b")
    joined = s.join(b, F.col("s.cust_id") == F.col("b.cust_id"), "full")
    take_batch = F.col("s.cust_id").isNull() | (
        F.col("b.cust_id").isNotNull() & F.col("b.cust_create_date").isNotNull()
        & (F.col("s.cust_create_date").isNull()
           | (F.col("b.cust_create_date") > F.col("s.cust_create_date"))))
    cols = stored.columns
    return joined.select(*[F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
                           for c in cols])


def silver_customers_upsert(spark: SparkSession, tables_dir: str,
                            cutoff: dt.date = dt.date(2022, 1, 1),
                            load_ts: dt.datetime = DEFAULT_LOAD_TS,
                            base_load_ts: dt.datetime = dt.datetime(2024, 12, 1),
                            store_dir: str | None = None) -> DataFrame:
    """Store silver customers from rows created before ``cutoff``, then merge the rest in.

    The base holds rows created before the cutoff (or with no date) and is
    stamped ``base_load_ts``; the batch holds the later rows and is stamped
    ``load_ts``.  Returns the stored table after the merge.
    """
    store = TableStore(spark, store_dir or scratch_path(spark, "customers"))
    raw = Tables(spark, tables_dir).crm_cust_info
    date = F.col("cust_create_date")
    base = raw.filter(date.isNull() | (date < F.lit(cutoff)))
    batch = raw.filter(date >= F.lit(cutoff))
    stored = store.replace("crm_cust_info", silver_crm_customers(base, base_load_ts))
    merged = merge_customers(stored, silver_crm_customers(batch, load_ts))
    return store.replace("crm_cust_info", merged)


def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole warehouse with the default as-of date and load time."""
    return build_warehouse(spark, tables_dir)
