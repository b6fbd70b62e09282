"""Loading new customers and sales lines into a stored warehouse without rebuilding it.

Sales lines and facts are stored per batch: loading a batch again replaces its own lines only.  What is left
to do is derived from the stored tables, so a load that stopped part way is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.keys import surrogate_key
from stratum.plans.warehouse import (
    DEFAULT_LOAD_TS,
    FACT_COLUMNS,
    Warehouse,
    customer_attributes,
    gold_dim_products,
    gold_fact_sales,
    silver_crm_customers,
    silver_crm_sales,
)
from stratum.plans.warehouse_build import in_parallel, merge_customers
from stratum.session import reliable_checkpoint
from stratum.sources.store import TableStore

REFERENCE_TABLES = ("crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")


def store_reference_tables(wh: Warehouse, silver: TableStore, gold: TableStore) -> None:
    """Store what does not arrive in batches: products, categories and the ERP's customer data."""
    tables = wh.silver_tables()
    stored = in_parallel({name: (lambda n=name: silver.replace(n, tables[n])) for name in REFERENCE_TABLES})
    gold.replace("dim_products", gold_dim_products(stored["crm_prd_info"], stored["erp_px_cat_g1v2"]))


def keep_customer_keys(customers: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``customer_id, customer_key``: keys of the stored dimension stay; new ids get the next keys in ascending order."""
    if stored is None:
        return surrogate_key(customers.select("customer_id"), ["customer_id"], "customer_key")
    keys = stored.select("customer_id", "customer_key")
    last = keys.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
    new = surrogate_key(customers.select("customer_id").join(keys, "customer_id", "left_anti"), ["customer_id"], "customer_key")
    return keys.unionByName(new.withColumn("customer_key", F.col("customer_key") + last))


def _batches_to_write(lines: DataFrame, fact: DataFrame, customers: DataFrame, batch: str) -> DataFrame:
    """Names of batches to write, and whether from their lines: the new batch and those without facts.

    The others have facts whose customer has become known since.
    """
    missing = lines.select("batch").distinct().join(fact.select("batch").distinct(), "batch", "left_anti")
    new = lines.sparkSession.range(1).select(F.lit(batch).alias("batch"))
    now_known = fact.filter("customer_key IS NULL").join(customers, "customer_id", "left_semi").select("batch").distinct()
    return reliable_checkpoint(missing.unionByName(new).withColumn("from_lines", F.lit(True))
                               .unionByName(now_known.withColumn("from_lines", F.lit(False)))
                               .groupBy("batch").agg(F.max("from_lines").alias("from_lines")))


def _with_known_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored facts with the keys of customers who were not known before; only lines without a key are joined."""
    no_key = F.col("customer_key").isNull() & F.col("customer_id").isNotNull()
    found = fact.filter(no_key).drop("customer_key").join(customers.select("customer_id", "customer_key"), "customer_id", "left")
    return fact.filter(~no_key).unionByName(found)


def load_batch(silver: TableStore, gold: TableStore, customers: DataFrame, sales: DataFrame, batch: str,
               load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Merge raw customers and sales lines, named ``batch``, into the stored tables; returns the stored fact.

    Customers keep the keys they have.  Earlier lines get the key of a customer who arrives only now.
    """
    people = silver_crm_customers(customers, load_ts)
    if silver.exists("crm_cust_info"):
        people = merge_customers(silver.read("crm_cust_info"), people)
    people = silver.replace("crm_cust_info", people)
    lines = silver.replace_batches("crm_sales_details", silver_crm_sales(sales, load_ts).withColumn("batch", F.lit(batch)))
    attributes = customer_attributes(people, silver.read("erp_cust_az12"), silver.read("erp_loc_a101"))
    stored = gold.read("dim_customers") if gold.exists("dim_customers") else None
    keys = keep_customer_keys(people.select(F.col("cust_id").alias("customer_id")), stored)
    dim_customers = gold.replace("dim_customers", attributes.join(keys, "customer_id"))

    def facts(of: DataFrame) -> DataFrame:
        return gold_fact_sales(of, gold.read("dim_products"), dim_customers,
                               ("sls_cust_id", "batch")).withColumnRenamed("sls_cust_id", "customer_id")

    if not gold.exists("fact_sales"):
        return gold.replace_batches("fact_sales", facts(lines)).select(*FACT_COLUMNS)
    fact = gold.spark.read.schema(facts(lines).schema).parquet(gold.path("fact_sales"))
    batches = _batches_to_write(lines, fact, dim_customers.select("customer_id"), batch)
    written = facts(lines.join(batches.filter("from_lines"), "batch", "left_semi"))
    # Batches are swapped in when all of them are written, so stored facts can be read for their own new version.
    earlier = _with_known_customers(fact.join(batches.filter("NOT from_lines"), "batch", "left_semi"), dim_customers)
    return gold.replace_batches("fact_sales", written.unionByName(earlier)).select(*FACT_COLUMNS)
