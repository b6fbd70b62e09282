"""Reading the raw Parquet tables of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw warehouse sources: CRM and ERP exports.
WAREHOUSE_SOURCES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

# All raw tables of the project, in the order reports list them.
PROJECT_TABLES = WAREHOUSE_SOURCES + (
    "leads",
    "won_deals",
    "retail_monthly",
    "legislator_terms",
    "staff",
    "pay_changes",
)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` files."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).staff``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
