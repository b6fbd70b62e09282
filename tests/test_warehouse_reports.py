"""Reports on the gold layer against their DuckDB SQL."""

import pytest
from pyspark.sql import functions as F

from stratum.operators.statistics import exact_median_by
from stratum.plans import warehouse_jobs as wj
from stratum.plans import warehouse_reports_sql as sql
from tests.conftest import assert_same_rows

CASES = [
    (wj.zero_sales_dates, sql.ZERO_SALES_DATES_SQL),
    (wj.categories_without_product_line, sql.CATEGORIES_WITHOUT_PRODUCT_LINE_SQL),
    (wj.subcategory_sales_range, sql.SUBCATEGORY_SALES_RANGE_SQL),
    (wj.category_rolling_sales, sql.CATEGORY_ROLLING_SALES_SQL),
    (wj.subcategory_orders_between, sql.SUBCATEGORY_ORDERS_BETWEEN_SQL),
    (wj.product_cumulative_monthly_sales, sql.PRODUCT_CUMULATIVE_MONTHLY_SALES_SQL),
    (wj.colour_products_never_sold, sql.COLOUR_PRODUCTS_NEVER_SOLD_SQL),
    (wj.subcategories_per_category, sql.SUBCATEGORIES_PER_CATEGORY_SQL),
    (wj.category_share_of_sales, sql.CATEGORY_SHARE_OF_SALES_SQL),
    (wj.line_average_price, sql.LINE_AVERAGE_PRICE_SQL),
    (wj.lowest_subcategory_per_category, sql.LOWEST_SUBCATEGORY_PER_CATEGORY_SQL),
    (wj.weekend_sales_by_year, sql.WEEKEND_SALES_BY_YEAR_SQL),
    (wj.subcategory_year_over_year, sql.SUBCATEGORY_YEAR_OVER_YEAR_SQL),
    (wj.unsold_products, sql.UNSOLD_PRODUCTS_SQL),
    (wj.unsold_subcategories, sql.UNSOLD_SUBCATEGORIES_SQL),
    (wj.sized_product_sales_by_year, sql.SIZED_PRODUCT_SALES_BY_YEAR_SQL),
    (wj.subcategory_monthly_quantity, sql.SUBCATEGORY_MONTHLY_QUANTITY_SQL),
    (wj.top_products_by_average_sale, sql.TOP_PRODUCTS_BY_AVERAGE_SALE_SQL),
    (wj.sales_kpi_sheet, sql.SALES_KPI_SHEET_SQL),
    (wj.product_name_dash_cleanup, sql.PRODUCT_NAME_DASH_CLEANUP_SQL),
    (wj.profile_null_counts, sql.PROFILE_NULL_COUNTS_SQL),
    (wj.customers_buying_whole_category, sql.CUSTOMERS_BUYING_WHOLE_CATEGORY_SQL),
    (wj.customer_sales_lookup, sql.CUSTOMER_SALES_LOOKUP_SQL),
    (wj.buyers_in_both_years, sql.BUYERS_IN_BOTH_YEARS_SQL),
    (wj.buyers_lost_next_year, sql.BUYERS_LOST_NEXT_YEAR_SQL),
    (wj.products_costlier_than_all, sql.PRODUCTS_COSTLIER_THAN_ALL_SQL),
    (wj.customer_order_summary, sql.CUSTOMER_ORDER_SUMMARY_SQL),
    (wj.sales_by_country_and_age, sql.SALES_BY_COUNTRY_AND_AGE_SQL),
    (wj.product_revenue_ranks, sql.PRODUCT_REVENUE_RANKS_SQL),
    (wj.subcategory_median_sale, sql.SUBCATEGORY_MEDIAN_SALE_SQL),
    (wj.shipping_lead_time_by_month, sql.SHIPPING_LEAD_TIME_BY_MONTH_SQL),
    (wj.check_orphan_sales, sql.CHECK_ORPHAN_SALES_SQL),
    (wj.basket_pairs, sql.BASKET_PAIRS_SQL),
    (wj.repeat_product_runs, sql.REPEAT_PRODUCT_RUNS_SQL),
    (wj.customer_purchase_cohorts, sql.CUSTOMER_PURCHASE_COHORTS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, query):
    assert_same_rows(job(spark, sf_dir), query, sf_dir)


def test_customer_lookup_parameters_are_values(spark, sf_dir):
    hostile = "11000 OR 1=1"  # made up for the test: text that would widen a pasted query
    with pytest.raises(Exception):
        wj.customer_sales_lookup(spark, sf_dir, customer_id=hostile).collect()
    assert wj.customer_sales_lookup(spark, sf_dir, customer_id=-1).count() == 0


def test_exact_median_small_groups(spark):
    df = spark.createDataFrame(
        [("a", v) for v in [100, 110, 100, 200, 205, 200, 150, 155, 160]]
        + [("b", 1), ("b", 4), ("b", None), ("c", 7)], "g string, v int")
    out = {r.g: (r.lines, float(r.m)) for r in exact_median_by(df, "g", "v", "m").collect()}
    assert out == {"a": (9, 155.0), "b": (2, 2.5), "c": (1, 7.0)}


def test_approximate_quantiles_within_rank_bound(spark, sf_dir):
    approx = wj.approx_subcategory_quantiles(spark, sf_dir)
    lines = wj.Warehouse(spark, sf_dir).fact_with_products().filter(F.col("sales_amount").isNotNull())
    for row in approx.collect():
        group = lines.filter(F.col("subcategory").eqNullSafe(row.subcategory))
        n = row.lines
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            below = group.filter(F.col("sales_amount") <= v).count()
            above = group.filter(F.col("sales_amount") >= v).count()
            assert below >= (q - 0.01) * n and above >= (1 - q - 0.01) * n


def test_approximate_distinct_customers(spark, sf_dir):
    approx = {r.sales_month: r.approx_customers for r in wj.approx_monthly_customers(spark, sf_dir).collect()}
    sales = wj.Warehouse(spark, sf_dir).silver_sales.filter(F.col("sls_order_dt").isNotNull())
    exact = sales.groupBy(F.trunc("sls_order_dt", "month").alias("m")) \
        .agg(F.count_distinct("sls_cust_id").alias("n")).collect()
    for r in exact:
        assert abs(approx[r.m] - r.n) <= 0.05 * r.n


def test_sample_is_repeatable_and_distinct(spark, sf_dir):
    a = [r[0] for r in wj.sample_orders(spark, sf_dir, n=50, seed=7).collect()]
    b = [r[0] for r in wj.sample_orders(spark, sf_dir, n=50, seed=7).collect()]
    c = [r[0] for r in wj.sample_orders(spark, sf_dir, n=50, seed=8).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 50 and sorted(a) != sorted(c)


def test_chunked_runs_equal_unchunked(spark):
    from stratum.operators.sequences import chunked_runs, run_ids
    import random
    rng = random.Random(5)
    rows = []
    for e in range(4):
        for i in range(300):
            rows.append((e, i // 7, i, rng.choice(["a", "b", None]) if e != 3 else "a"))
    df = spark.createDataFrame(rows, "e int, day int, pos int, v string")
    got = sorted((r.e, r.v or "", r._first.pos, r.run_length)
                 for r in chunked_runs(df, "e", "day", ["day", "pos"], "v").collect())
    plain = run_ids(df, ["e"], ["day", "pos"], "v")
    want = sorted((r.e, r.v or "", r.start, r.n) for r in plain.groupBy("e", "_run").agg(
        F.first("v").alias("v"), F.min("pos").alias("start"), F.count("*").alias("n")).collect())
    assert got == want
    long = chunked_runs(df, "e", "day", ["day", "pos"], "v", least=3).collect()
    assert sorted((r.e, r.v or "", r._first.pos, r.run_length) for r in long) == [x for x in want if x[3] >= 3]


@pytest.mark.parametrize("job,query", [
    (wj.product_versions_newest_first, sql.PRODUCT_VERSIONS_NEWEST_FIRST_SQL),
    (wj.product_name_words, sql.PRODUCT_NAME_WORDS_SQL),
    (wj.order_date_calendar, sql.ORDER_DATE_CALENDAR_SQL),
])
def test_catalog_and_calendar(spark, sf_dir, job, query):
    assert_same_rows(job(spark, sf_dir), query, sf_dir)


def test_reverse_ids_golden(spark, tmp_path):
    rows = [(i, f"K-{c}", None, None, None, None, None) for i, c in
            [(1, "A"), (2, "A"), (3, "A"), (9, "A"), (4, "B"), (5, "B"), (6, "B"), (7, "B"), (8, "B")]]
    d = tmp_path / "t"
    spark.createDataFrame(rows, "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                                "prd_start_dt timestamp_ntz, prd_end_date timestamp_ntz") \
        .write.parquet(str(d / "crm_prd_info.parquet"))
    out = {r.prd_id: r.new_prd_id for r in wj.product_versions_newest_first(spark, str(d)).collect()}
    assert [out[i] for i in (1, 2, 3, 9)] == [9, 3, 2, 1]
    assert [out[i] for i in (4, 5, 6, 7, 8)] == [8, 7, 6, 5, 4]
