"""Warehouse batches, purchase follow-ups, forecasts and site lists on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratum.plans import events, events_sql, retail, warehouse_batches, warehouse_sql
from stratum.plans.quality import reconcile_customer_sources
from stratum.plans.warehouse import Warehouse
from stratum.plans.warehouse_batches import load_batch, store_reference_tables
from stratum.sources.store import TableStore
from stratum.sources.tables import read_table
from tests.conftest import assert_same_rows


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def sorted_rows(df):
    return sorted(map(str, df.collect()))


def test_a_batch_loaded_again_or_after_a_stop_changes_nothing(spark, sf_dir, tmp_path):
    silver, gold = TableStore(spark, f"{tmp_path}/silver"), TableStore(spark, f"{tmp_path}/gold")
    store_reference_tables(Warehouse(spark, sf_dir), silver, gold)
    people, sales = (read_table(spark, sf_dir, t) for t in ("crm_cust_info", "crm_sales_details"))
    recent, second = F.coalesce(F.col("cust_id") % 3 == 0, F.lit(False)), F.coalesce(F.col("sls_cust_id") % 2 == 0, F.lit(False))
    load_batch(silver, gold, people.filter(~recent), sales.filter(~second), "base")
    keys = {r.customer_id: r.customer_key for r in gold.read("dim_customers").collect()}
    once = sorted_rows(load_batch(silver, gold, people.filter(recent), sales.filter(second), "new"))
    assert len(once) == sales.count()
    now = {r.customer_id: r.customer_key for r in gold.read("dim_customers").collect()}
    assert keys.items() <= now.items() and sorted(now.values()) == list(range(1, len(now) + 1))
    # Earlier lines of customers who came with the second batch have their keys now.
    lost = gold.read("fact_sales").filter("customer_key IS NULL").join(gold.read("dim_customers"), "customer_id", "left_semi")
    assert lost.isEmpty()
    assert sorted_rows(load_batch(silver, gold, people.filter(recent), sales.filter(second), "new")) == once
    # As after a stop between the dimension and the facts.
    stopped = TableStore(spark, f"{tmp_path}/stopped")
    for name in ("dim_products", "dim_customers"):
        stopped.replace(name, gold.read(name))
    assert sorted_rows(load_batch(silver, stopped, people.filter(recent), sales.filter(second), "new")) == once


def test_customers_who_come_later_do_not_join_known_lines_again(spark, sf_dir, tmp_path, monkeypatch):
    silver, gold = TableStore(spark, f"{tmp_path}/silver"), TableStore(spark, f"{tmp_path}/gold")
    store_reference_tables(Warehouse(spark, sf_dir), silver, gold)
    people, sales = (read_table(spark, sf_dir, t) for t in ("crm_cust_info", "crm_sales_details"))
    recent = F.coalesce(F.col("cust_id") % 3 == 0, F.lit(False))
    before = load_batch(silver, gold, people.filter(~recent), sales, "base").filter("customer_key IS NULL").count()
    joined = []
    join_lines = warehouse_batches.gold_fact_sales
    monkeypatch.setattr(warehouse_batches, "gold_fact_sales", lambda lines, *rest: joined.append(lines) or join_lines(lines, *rest))
    after = load_batch(silver, gold, people.filter(recent), sales.limit(0), "customers only")
    assert after.count() == sales.count() and after.filter("customer_key IS NULL").count() < before
    assert joined[-1].isEmpty()


def test_events_after_a_purchase(spark, tmp_path):
    start = dt.datetime(2024, 2, 29, 23, 0)
    made_up = [(i, start + dt.timedelta(hours=h), u, "purchase" if i % 2 == 0 else "view")
               for i, (h, u) in enumerate([(0, 1), (0, 1), (29, 1), (30, 1), (28, 2), (57, 1), (1, None), (2, None), (58, 1)])]
    made_up += [made_up[2], (100, None, 1, "purchase"), (101, start, 1, "Purchase"), (102, start, 1, None)]
    d = table(spark, tmp_path, "events", made_up, "event_id long, ts timestamp_ntz, user_id long, event_type string")
    found = events.purchase_followups(spark, d)
    assert {r.event_id: r.events_in_window for r in found.collect()} == {0: 1, 2: 3, 4: 0, 6: 0, 8: 0, 100: 0}
    first = found.filter("event_id = 0").first()
    assert first.follow_up_until == dt.datetime(2024, 3, 2, 4) and first.warranty_until == dt.datetime(2026, 5, 29, 23)


def test_followups_equal_the_plain_join(spark, sf_dir):
    assert_same_rows(events.purchase_followups(spark, sf_dir), events_sql.PURCHASE_FOLLOWUPS_SQL, sf_dir)


def test_forecast_ignores_the_forecast_year_and_beats_last_year(spark, sf_dir, tmp_path):
    found = retail.retail_sales_forecast(spark, sf_dir).collect()
    raw = read_table(spark, sf_dir, "retail_monthly")
    raw.filter("sales_month < '2020-01-01'").write.parquet(f"{tmp_path}/retail_monthly.parquet")
    blind = retail.retail_sales_forecast(spark, str(tmp_path)).collect()
    assert {(r.kind_of_business, r.sales_month): r.forecast for r in found} == {
        (r.kind_of_business, r.sales_month): r.forecast for r in blind}
    before = {(r.kind_of_business, r.sales_month.month): float(r.sales)
              for r in raw.filter("year(sales_month) = 2019 AND sales IS NOT NULL").collect()}
    known = [(r.forecast, before[r.kind_of_business, r.sales_month.month], float(r.actual)) for r in found
             if r.actual is not None and (r.kind_of_business, r.sales_month.month) in before]
    assert sum(abs(f - a) for f, _, a in known) < sum(abs(b - a) for _, b, a in known)


def test_customers_missing_in_a_source(spark, sf_dir):
    assert_same_rows(reconcile_customer_sources(spark, sf_dir), warehouse_sql.RECONCILE_CUSTOMER_SOURCES_SQL, sf_dir)
