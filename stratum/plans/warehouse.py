"""The sales warehouse: raw CRM/ERP exports -> bronze -> silver -> gold star schema.

Silver rules cleanse one source table each; gold joins them into a customer
dimension, a product dimension and a sales fact with gap-free surrogate keys.
Every function takes DataFrames and returns a lazy DataFrame; ``Warehouse``
wires them to a folder of raw tables, and ``build_warehouse`` writes all layers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import (
    clean_code,
    map_codes,
    strip_cr,
    trim_spaces,
    yyyymmdd_to_date,
)
from stratum.operators.cleansing import (
    dedup_latest,
    keep_one_per_key,
    next_start_end_dates,
    repair_sales_and_price,
)
from stratum.operators.keys import surrogate_key
from stratum.sources.tables import Tables, table_path

# Defaults for the load time stamped on silver rows and the date against which
# birth dates are judged; callers pass their own for a real load.
DEFAULT_LOAD_TS = dt.datetime(2025, 1, 1, 0, 0, 0)
DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Code-to-label mappings of the CRM master data.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP gender spellings after carriage returns, spaces and case are removed.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# ERP country codes and spellings (compared without spaces, ignoring case).
COUNTRY_NAMES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "UNITEDSTATES": "United States",
    "UNITEDKINGDOM": "United Kingdom",
}


def _ts(load_ts) -> F.Column:
    return F.lit(load_ts).cast("timestamp")


# ---------------------------------------------------------------- silver rules

def silver_crm_customers(raw: DataFrame, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Newest version per customer, names trimmed, codes spelled out, load time stamped."""
    valid = raw.filter(F.col("cust_id").isNotNull() & (F.col("cust_id") != 0))
    newest = dedup_latest(valid, "cust_id", [
        F.col("cust_create_date").desc_nulls_last(),
        # Remaining columns only make the pick among tied versions repeatable.
        F.col("cust_key").asc_nulls_last(), F.col("cust_firstname").asc_nulls_last(),
        F.col("cust_lastname").asc_nulls_last(), F.col("cust_marital_status").asc_nulls_last(),
        F.col("cust_gender").asc_nulls_last(),
    ])
    return newest.select(
        "cust_id",
        "cust_key",
        trim_spaces("cust_firstname").alias("cust_firstname"),
        trim_spaces("cust_lastname").alias("cust_lastname"),
        map_codes(clean_code("cust_marital_status"), MARITAL_STATUS).alias("cust_marital_status"),
        map_codes(clean_code("cust_gender"), GENDER).alias("cust_gender"),
        "cust_create_date",
        _ts(load_ts).alias("dwh_create_date"),
    )


def silver_crm_products(raw: DataFrame, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Split the product key, spell out the line, and end each version at the next start."""
    prepared = raw.select(
        "prd_id",
        F.col("prd_key").alias("_raw_key"),
        F.replace(F.substring("prd_key", 1, 5), F.lit("-"), F.lit("_")).alias("cat_id"),
        F.col("prd_key").substr(F.lit(7), F.greatest(F.length("prd_key"), F.lit(0))).alias("prd_key"),
        "prd_nm",
        "prd_cost",
        map_codes(clean_code("prd_line"), PRODUCT_LINE).alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
    )
    ended = next_start_end_dates(prepared, "_raw_key", "prd_start_dt", "prd_id", "prd_end_dt")
    return ended.select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
        "prd_start_dt", "prd_end_dt", _ts(load_ts).alias("dwh_create_date"))


def silver_crm_sales(raw: DataFrame, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Integer dates to dates and sales/price repaired from each other; one row per line."""
    sales, price = repair_sales_and_price(
        F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price"))
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        yyyymmdd_to_date("sls_order_dt").alias("sls_order_dt"),
        yyyymmdd_to_date("sls_ship_dt").alias("sls_ship_dt"),
        yyyymmdd_to_date("sls_due_dt").alias("sls_due_dt"),
        sales.alias("sls_sales"),
        "sls_quantity",
        price.alias("sls_price"),
        _ts(load_ts).alias("dwh_create_date"),
    )


def silver_erp_customers(raw: DataFrame, as_of=DEFAULT_AS_OF, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Strip the NAS prefix, blank out future birth dates and map gender spellings."""
    cid = F.col("cid")
    return raw.select(
        F.when(F.upper(F.substring(cid, 1, 3)) == "NAS",
               cid.substr(F.lit(4), F.length(cid))).otherwise(cid).alias("cid"),
        F.when(F.col("bdate") > F.lit(as_of).cast("date"), F.lit(None).cast("date"))
        .otherwise(F.col("bdate")).alias("bdate"),
        map_codes(clean_code(strip_cr("gen")), ERP_GENDER).alias("gen"),
        _ts(load_ts).alias("dwh_create_date"),
    )


def silver_erp_locations(raw: DataFrame, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Remove dashes from ids and map country codes and spellings to one name."""
    squeezed = F.upper(F.regexp_replace(F.col("cntry"), "[ \r]", ""))
    mapped = map_codes(squeezed, COUNTRY_NAMES, default=None)
    country = (F.when(F.col("cntry").isNull() | (squeezed == ""), F.lit("NA"))
               .otherwise(F.coalesce(mapped, trim_spaces(strip_cr("cntry")))))
    return raw.select(
        F.replace(F.col("cid"), F.lit("-"), F.lit("")).alias("cid"),
        country.alias("cntry"),
        _ts(load_ts).alias("dwh_create_date"),
    )


def silver_erp_categories(raw: DataFrame, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Strip carriage returns and spaces from the maintenance flag."""
    return raw.select(
        "id", "cat", "subcat",
        trim_spaces(strip_cr("maintenance")).alias("maintenance"),
        _ts(load_ts).alias("dwh_create_date"),
    )


# ------------------------------------------------------------------ gold layer

def gold_dim_customers(customers: DataFrame, erp_customers: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """Customer dimension: the attributes of every customer under a gap-free key."""
    keyed = surrogate_key(customer_attributes(customers, erp_customers, locations), ["customer_id"], "customer_key")
    return keyed.select("customer_key", "customer_id", "customer_number", "first_name",
                        "last_name", "country", "marital_status", "gender", "birthdate",
                        "create_date")


def customer_attributes(customers: DataFrame, erp_customers: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """Customers from the CRM master, ERP demographics and ERP countries.

    ERP rows are reduced to one per id with a map-side combining aggregate
    before the joins, so a repeated id cannot multiply customers.
    """
    demo = keep_one_per_key(erp_customers, "cid", ["bdate", "gen"])
    loc = keep_one_per_key(locations, "cid", ["cntry"])
    c = customers.alias("c")
    joined = (c.join(demo.alias("d"), F.col("c.cust_key") == F.col("d.cid"), "left")
              .join(loc.alias("l"), F.col("c.cust_key") == F.col("l.cid"), "left"))
    gender = (F.when(F.col("c.cust_gender") != "NA", F.col("c.cust_gender"))
              .otherwise(F.coalesce(F.col("d.gen"), F.lit("NA"))))
    return joined.select(
        F.col("c.cust_id").alias("customer_id"),
        F.col("c.cust_key").alias("customer_number"),
        F.col("c.cust_firstname").alias("first_name"),
        F.col("c.cust_lastname").alias("last_name"),
        F.col("l.cntry").alias("country"),
        F.col("c.cust_marital_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("d.bdate").alias("birthdate"),
        F.col("c.cust_create_date").alias("create_date"),
    )


def gold_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category and a gap-free key.

    The category list is keyed by a five-character code, so it stays small
    whatever the sales volume, and Spark broadcasts it by its size.
    """
    current = products.filter(F.col("prd_end_dt").isNull())
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    joined = current.join(cats, current.cat_id == F.col("_cat_id"), "left")
    dim = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    keyed = surrogate_key(dim, ["start_date", "product_number", "product_id"], "product_key")
    return keyed.select("product_key", "product_id", "product_number", "product_name",
                        "category_id", "category", "subcategory", "maintenance", "cost",
                        "product_line", "start_date")


FACT_COLUMNS = ("order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price")
# Product attributes that reports read beside the fact.
PRODUCT_ATTRIBUTES = ("product_number", "product_name", "category", "subcategory", "product_line")


def gold_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame | None,
                    product_attributes: tuple[str, ...] = ()) -> DataFrame:
    """Sales lines with natural keys replaced by surrogate keys; unmatched lines stay.

    Both are left joins on the natural key.  One product number carries a large
    share of all lines; adaptive execution broadcasts the dimension when it is
    small and otherwise splits the hot key's partition (skew join).
    ``product_attributes`` carries dimension columns through the same join,
    for reports that need them beside the fact.  Without ``dim_customers`` the
    customer key is left out: each customer id occurs once in the dimension,
    so that join never changes which lines there are.
    """
    extra = [a for a in product_attributes if a != "product_number" and a in dim_products.columns]
    p = dim_products.select(F.col("product_number").alias("_pn"), "product_key", *extra)
    joined = sales.join(p, sales.sls_prd_key == F.col("_pn"), "left")
    keys = ["product_key"]
    if dim_customers is not None:
        c = dim_customers.select(F.col("customer_id").alias("_cid"), "customer_key")
        joined = joined.join(c, sales.sls_cust_id == F.col("_cid"), "left")
        keys.append("customer_key")
    attrs = [F.col("_pn").alias("product_number") if a == "product_number" else F.col(a)
             for a in product_attributes]
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        *keys,
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *attrs,
    )


# ------------------------------------------------------------ layer accessors

class Warehouse:
    """Silver and gold layers over a folder of raw source tables, built lazily.

    Properties are cached, so a job that uses the fact and the product
    dimension builds the dimension (and its surrogate key) once.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF,
                 load_ts=DEFAULT_LOAD_TS):
        self.spark = spark
        self.raw = Tables(spark, raw_dir)
        self.as_of = as_of
        self.load_ts = load_ts

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver_crm_customers(self.raw.crm_cust_info, self.load_ts)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver_crm_products(self.raw.crm_prd_info, self.load_ts)

    @cached_property
    def silver_sales(self) -> DataFrame:
        return silver_crm_sales(self.raw.crm_sales_details, self.load_ts)

    @cached_property
    def silver_erp_customers(self) -> DataFrame:
        return silver_erp_customers(self.raw.erp_cust_az12, self.as_of, self.load_ts)

    @cached_property
    def silver_locations(self) -> DataFrame:
        return silver_erp_locations(self.raw.erp_loc_a101, self.load_ts)

    @cached_property
    def silver_categories(self) -> DataFrame:
        return silver_erp_categories(self.raw.erp_px_cat_g1v2, self.load_ts)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold_dim_customers(self.silver_customers, self.silver_erp_customers,
                                  self.silver_locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold_dim_products(self.silver_products, self.silver_categories)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold_fact_sales(self.silver_sales, self.dim_products, self.dim_customers)

    def silver_tables(self) -> dict[str, DataFrame]:
        """The six silver tables keyed by the raw table they cleanse."""
        return {
            "crm_cust_info": self.silver_customers,
            "crm_prd_info": self.silver_products,
            "crm_sales_details": self.silver_sales,
            "erp_cust_az12": self.silver_erp_customers,
            "erp_loc_a101": self.silver_locations,
            "erp_px_cat_g1v2": self.silver_categories,
        }

    def silver_sales_between(self, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
        """Silver sales lines whose order date lies in one of the [start, end] ranges.

        The same ranges are also applied to the raw ``yyyymmdd`` integers, an
        equivalent condition on valid dates that Parquet can evaluate against
        row-group statistics, so the scan skips data outside the ranges.
        """
        raw_cond = F.lit(False)
        date_cond = F.lit(False)
        for start, end in ranges:
            raw_cond = raw_cond | F.col("sls_order_dt").between(_yyyymmdd(start), _yyyymmdd(end))
            date_cond = date_cond | F.col("sls_order_dt").between(F.lit(start), F.lit(end))
        raw = self.raw.crm_sales_details.filter(raw_cond)
        return silver_crm_sales(raw, self.load_ts).filter(date_cond)

    def fact_sales_between(self, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
        """Fact lines ordered within one of the ranges (see ``silver_sales_between``)."""
        return gold_fact_sales(self.silver_sales_between(ranges), self.dim_products, self.dim_customers)

    def sales_lines(self, ranges: Sequence[tuple[dt.date, dt.date]] | None = None,
                    attributes: tuple[str, ...] = PRODUCT_ATTRIBUTES,
                    customer_id: bool = False) -> DataFrame:
        """Fact lines with product key and attributes but no customer key.

        For reports that never look at customers, or that aggregate by the
        natural ``customer_id`` first and join the customer dimension to the
        much smaller result: the lines are the fact's lines.
        """
        sales = self.silver_sales if ranges is None else self.silver_sales_between(ranges)
        lines = gold_fact_sales(sales.withColumn("_customer_id", F.col("sls_cust_id")),
                                self.dim_products, None, attributes + (("_customer_id",) if customer_id else ()))
        return lines.withColumnRenamed("_customer_id", "customer_id") if customer_id else lines

    def fact_with_products(self, ranges: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
        """Fact lines with their product's attributes (NULL for unknown products).

        The attributes come through the same join that finds the product key.
        """
        sales = self.silver_sales if ranges is None else self.silver_sales_between(ranges)
        return gold_fact_sales(sales, self.dim_products, self.dim_customers, PRODUCT_ATTRIBUTES)


class StoredGold(Warehouse):
    """The gold layer read from its stored tables, for reports that need not cleanse and number everything again.

    Reports on silver or raw tables need a folder of raw tables and fail here.
    """

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self.raw.dim_customers

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.raw.dim_products

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.raw.fact_sales

    def fact_sales_between(self, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
        inside = F.lit(False)
        for start, end in ranges:
            inside = inside | F.col("order_date").between(F.lit(start), F.lit(end))
        return self.fact_sales.filter(inside)

    def sales_lines(self, ranges: Sequence[tuple[dt.date, dt.date]] | None = None,
                    attributes: tuple[str, ...] = PRODUCT_ATTRIBUTES, customer_id: bool = False) -> DataFrame:
        """Fact lines with product attributes; ``customer_id`` is NULL for customers without a gold row."""
        lines = self.fact_with_products(ranges, attributes)
        if customer_id:
            lines = lines.join(self.dim_customers.select("customer_key", "customer_id"), "customer_key", "left")
        return lines.drop("customer_key")

    def fact_with_products(self, ranges: Sequence[tuple[dt.date, dt.date]] | None = None,
                           attributes: tuple[str, ...] = PRODUCT_ATTRIBUTES) -> DataFrame:
        lines = self.fact_sales if ranges is None else self.fact_sales_between(ranges)
        return lines.join(self.dim_products.select("product_key", *attributes), "product_key", "left") if attributes else lines


def warehouse_of(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse in a folder: its stored gold tables if it holds any, or else built from its raw tables."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, "fact_sales"))
    stored = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return (StoredGold if stored else Warehouse)(spark, tables_dir)


def _yyyymmdd(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def year_range(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year, 12, 31)
