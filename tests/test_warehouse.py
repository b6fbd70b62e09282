"""Silver and gold layers against their DuckDB SQL, plus hand-made dirty rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.plans import warehouse as wh
from stratum.plans import warehouse_sql as sql
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def warehouse(spark, sf_dir):
    return wh.Warehouse(spark, sf_dir)


@pytest.mark.parametrize("attr,query", [
    ("silver_customers", sql.SILVER_CRM_CUSTOMERS_SQL),
    ("silver_products", sql.SILVER_CRM_PRODUCTS_SQL),
    ("silver_sales", sql.SILVER_CRM_SALES_SQL),
    ("silver_erp_customers", sql.SILVER_ERP_CUSTOMERS_SQL),
    ("silver_locations", sql.SILVER_ERP_LOCATIONS_SQL),
    ("silver_categories", sql.SILVER_ERP_CATEGORIES_SQL),
    ("dim_customers", sql.GOLD_DIM_CUSTOMERS_SQL),
    ("dim_products", sql.GOLD_DIM_PRODUCTS_SQL),
    ("fact_sales", sql.GOLD_FACT_SALES_SQL),
])
def test_layer_matches_sql(warehouse, sf_dir, attr, query):
    assert_same_rows(getattr(warehouse, attr), query, sf_dir)


def test_sales_repairs(spark):
    rows = [
        ("SO1", "P", 1, 20240105, 0, 2024011, 10, 2, 5),     # consistent line
        ("SO2", "P", 1, 20240230, 20240301, 20240310, None, 3, 4),  # invalid date, missing sales
        ("SO3", "P", 1, 20240101, 20240102, 20240103, 7, 2, -3),  # sales 2*3=6, price 7/2 -> 4
        ("SO4", "P", 1, 20240101, 20240102, 20240103, 9, 2, 0),   # price 0: sales 0, price 9/2 -> 5
        ("SO5", "P", 1, 20240101, 20240102, 20240103, 9, None, None),
    ]
    schema = ("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
              "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
    out = {r.sls_ord_num: r for r in wh.silver_crm_sales(spark.createDataFrame(rows, schema)).collect()}
    assert out["SO1"].sls_sales == 10 and out["SO1"].sls_price == 5
    assert out["SO1"].sls_ship_dt is None and out["SO1"].sls_due_dt is None
    assert out["SO2"].sls_order_dt is None and out["SO2"].sls_sales == 12
    assert out["SO3"].sls_sales == 6 and out["SO3"].sls_price == 4
    assert out["SO4"].sls_sales == 0 and out["SO4"].sls_price == 5
    # A positive amount with nothing to compare it with stays.
    assert out["SO5"].sls_sales == 9 and out["SO5"].sls_price is None


def test_customers_keep_newest_and_map_codes(spark):
    rows = [
        (1, "CX1", " Ann ", "Lee ", " m", "f", dt.date(2020, 1, 1)),
        (1, "CX1", "Ann", "Lee", "S", "M", dt.date(2021, 1, 1)),
        (1, "CX1", "Ann", "Lee", "S", "M", None),
        (0, "CX0", "Zero", "Id", "M", "M", dt.date(2021, 1, 1)),
        (None, "CXN", "Null", "Id", "M", "M", dt.date(2021, 1, 1)),
        (2, "CX2", " Bo", "Wu", "", None, None),
    ]
    schema = ("cust_id bigint, cust_key string, cust_firstname string, cust_lastname string, "
              "cust_marital_status string, cust_gender string, cust_create_date date")
    out = {r.cust_id: r for r in wh.silver_crm_customers(spark.createDataFrame(rows, schema)).collect()}
    assert set(out) == {1, 2}
    assert out[1].cust_create_date == dt.date(2021, 1, 1) and out[1].cust_marital_status == "Single"
    assert out[2].cust_firstname == " Bo" and out[2].cust_marital_status == "NA"
    assert out[2].cust_gender == "NA"


def test_surrogate_keys_are_gap_free(warehouse):
    dim = warehouse.dim_customers
    stats = dim.agg(F.min("customer_key"), F.max("customer_key"), F.count("*"),
                    F.count_distinct("customer_key")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
    ordered = dim.orderBy("customer_id").select("customer_key").collect()
    assert [r[0] for r in ordered] == list(range(1, len(ordered) + 1))
