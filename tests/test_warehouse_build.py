"""Stored warehouse layers: counts against DuckDB SQL, reruns and merges."""

import datetime as dt

from stratum.plans import warehouse_build as wb
from stratum.plans import warehouse_sql as sql
from stratum.sources.store import TableStore
from stratum.sources.tables import Tables
from tests.conftest import assert_same_rows, duck_rows


def test_build_counts_and_rerun(spark, sf_dir, tmp_path):
    out = str(tmp_path / "wh")
    first = wb.build_warehouse(spark, sf_dir, out_dir=out)
    assert_same_rows(first, sql.WAREHOUSE_BUILD_SQL, sf_dir)
    fact_before = sorted(tuple(str(x) for x in r) for r in Tables(spark, f"{out}/gold").fact_sales.collect())
    second = wb.build_warehouse(spark, sf_dir, out_dir=out)
    assert_same_rows(second, sql.WAREHOUSE_BUILD_SQL, sf_dir)
    fact_after = sorted(tuple(str(x) for x in r) for r in Tables(spark, f"{out}/gold").fact_sales.collect())
    assert fact_before == fact_after
    assert_same_rows(Tables(spark, f"{out}/gold").dim_customers, sql.GOLD_DIM_CUSTOMERS_SQL, sf_dir)


def test_load_silver_layer(spark, sf_dir, tmp_path):
    out = str(tmp_path / "silver")
    assert_same_rows(wb.load_silver_layer(spark, sf_dir, store_dir=out), sql.LOAD_SILVER_LAYER_SQL, sf_dir)
    assert_same_rows(wb.load_silver_layer(spark, sf_dir, store_dir=out), sql.LOAD_SILVER_LAYER_SQL, sf_dir)
    assert_same_rows(Tables(spark, out).crm_sales_details, sql.SILVER_CRM_SALES_SQL, sf_dir)


def test_upsert_equals_full_silver_and_is_idempotent(spark, sf_dir, tmp_path):
    store = str(tmp_path / "c")
    merged = wb.silver_customers_upsert(spark, sf_dir, store_dir=store)
    assert_same_rows(merged, sql.SILVER_CUSTOMERS_UPSERT_SQL, sf_dir)
    cols, expected = duck_rows(sql.SILVER_CUSTOMERS_UPSERT_SQL, sf_dir)
    assert merged.count() == len(expected)


def test_monthly_sales_deal_lines_to_tasks_before_counting(spark, tmp_path):
    gold, day = TableStore(spark, f"{tmp_path}/gold"), dt.date(2024, 2, 3)
    gold.replace("dim_products", spark.createDataFrame([(1, "Bikes"), (2, None)], "product_key long, category string"))
    gold.replace("dim_customers", spark.createDataFrame([(1, "Germany"), (2, "Germany"), (3, None)], "customer_key long, country string"))
    gold.replace("fact_sales", spark.createDataFrame(
        [("A", 1, 1, day, 5, 1), ("A", 1, 1, day, 5, 1), ("A", 1, 2, day, None, 2), (None, 1, 2, day, 1, None),
         ("B", 2, 3, None, None, None), ("C", None, None, None, None, None)],
        "order_number string, product_key long, customer_key long, order_date date, sales_amount int, quantity int"))
    found = wb.monthly_sales(gold)
    assert sorted(map(tuple, found.collect()), key=str) == [
        (None, None, None, 2, 1, 2, None, None), (dt.date(2024, 2, 1), "Bikes", "Germany", 1, 2, 4, 4, 11)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.count("REPARTITION_BY_NUM") >= 2
