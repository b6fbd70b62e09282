"""Reports on hand-made rows: places, rules, skills, pay, shipping dates and late orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratum.operators.changes import set_where
from stratum.operators.cleansing import repair_sales_and_price
from stratum.operators.hierarchy import subtree_totals, tree_levels
from stratum.plans import places, staff, value_rules, warehouse_jobs


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_shortest_entry_of_each_pair_of_places(spark, tmp_path):
    made_up = [("A", "B", 5), ("B", "A", 4), ("B", "A", 4), ("C", "A", None), ("A", "C", 9), ("D", "D", None),
               ("F", "E", 1), ("E", "F", 1)]
    d = table(spark, tmp_path, "distances", made_up, "place1 string, place2 string, distance int")
    assert rows(places.symmetric_route_pairs(spark, d)) == {("B", "A", 4), ("A", "C", 9), ("D", "D", None), ("E", "F", 1)}


def test_points_and_cells_of_accidents(spark, tmp_path):
    texts = ["'POINT(51.51 -0.001)'", " point ( +51.519  -0.009 ) ", "POINT(51 )", "POINT(1,2)", "", None, "POINT(1 2)\nx"]
    made_up = [(i, t, "fatal" if i else "Slight", i or None) for i, t in enumerate(texts)]
    d = table(spark, tmp_path, "accidents", made_up,
              "accident_id long, latlong string, accident_severity string, casualty_count int")
    found = {r[0]: (r[1], r[2]) for r in places.accident_points(spark, d).collect()}
    assert found == {0: (51.51, -0.001), 1: (51.519, -0.009), **{i: (None, None) for i in range(2, 7)}}
    assert rows(places.accident_hotspots(spark, d)) == {(Decimal("51.51"), Decimal("-0.01"), 2, 1, 1)}


def test_rules_combine_the_values_of_other_rows(spark, tmp_path):
    made_up = [(1, "1 + 2", 7), (2, "1/3", -3), (3, "2 / 2", 0), (4, "1/2", None), (5, "1*4", 1), (6, "1-9", 1),
               (7, "1--2", 1), (8, None, 1), (9, "2*2", 1), (10, "99999999999999999999+1", 1)]
    d = table(spark, tmp_path, "value_rules", made_up, "id long, rule string, val int")
    answers = {r.id: r.answer for r in value_rules.row_reference_rules(spark, d).collect()}
    assert answers == {1: 4, 2: None, 3: 1, 4: Decimal("-2.3333"), 5: None, 6: 6, 7: None, 8: None, 9: 9, 10: None}


def test_exactly_the_required_skills(spark, tmp_path):
    made_up = [(1, "SQL"), (1, "sql "), (2, "Excel"), (2, " SQL"), (3, "SQL"), (3, "Excel"), (3, "R"), (4, None), (5, "Excel")]
    d = table(spark, tmp_path, "staff_skills", made_up, "emp_id long, skill string")
    assert rows(staff.staff_skill_division(spark, d)) == {(1, 1), (2, 2)}


def test_below_the_own_average_and_above_another(spark, tmp_path):
    made_up = [(1, 1, 100), (2, 1, 300), (3, 2, 50), (4, 2, 70), (5, 3, None), (6, 1, 60), (7, 1, None)]
    d = table(spark, tmp_path, "staff", [(e, t, s and Decimal(s)) for e, t, s in made_up],
              "emp_id long, dept_id int, salary decimal(10,2)")
    assert rows(staff.staff_between_department_averages(spark, d)) == {(1, 1, Decimal(100), 153.33)}


def test_growth_ranks_of_extreme_and_close_ratios(spark, tmp_path):
    first, last = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    pay = {1: ("100.00", "110.00"), 2: ("10.00", "10000.00"), 3: ("99999999.97", "99999999.98"), 4: ("99999999.98", "99999999.99")}
    d = table(spark, tmp_path, "pay_changes", [(e, day, Decimal(s), "No") for e, p in pay.items() for day, s in zip((first, last), p)],
              "emp_id long, change_date date, salary decimal(10,2), promotion string")
    table(spark, tmp_path, "staff", [(e,) for e in pay], "emp_id long")
    assert {r.emp_id: r.growth_rank for r in staff.pay_history_report(spark, d).collect()} == {2: 1, 1: 2, 3: 3, 4: 4}


def test_a_positive_amount_stays_without_a_price(spark):
    made_up = [(100, 2, None), (100, None, 50), (100, 2, 40), (None, 2, 40), (None, 2, None), (-5, 2, 3)]
    df = spark.createDataFrame(made_up, "s int, q int, p int")
    sales, price = repair_sales_and_price(F.col("s"), F.col("q"), F.col("p"))
    assert [tuple(r) for r in df.select(sales, price).collect()] == [(100, 50), (100, 50), (80, 40), (80, 40), (None, None), (6, 3)]


def test_update_only_where_a_condition_is_true(spark):
    df = spark.createDataFrame([(1, 1), (2, None), (3, 5)], "a int, b int")
    assert rows(set_where(df, F.col("b") > 2, {"b": F.col("a") * 10})) == {(1, 1), (2, None), (3, 30)}


def test_totals_of_a_deep_chain_with_a_branch(spark):
    chain = [(i, i - 1 if i else None) for i in range(100)] + [(200, 50)]
    levels = tree_levels(spark.createDataFrame(chain, "e long, m long"), "e", "m")
    found = {r[0]: tuple(r)[1:] for r in subtree_totals(levels, "e", "m").collect()}
    assert found[0] == (1, 100, 99) and found[50] == (2, 50, 49) and found[99] == (0, 0, 0) and found[51] == (1, 48, 48)


def test_stored_shipping_dates_are_repaired_once(spark, sf_dir, tmp_path):
    once = warehouse_jobs.repair_shipping_dates(spark, sf_dir, str(tmp_path)).collect()
    again = warehouse_jobs.repair_shipping_dates(spark, sf_dir, str(tmp_path)).collect()
    assert sorted(map(str, once)) == sorted(map(str, again))
    assert all(r.sls_ship_dt == r.sls_due_dt or r.sls_ship_dt >= (r.sls_order_dt or r.sls_ship_dt) for r in once if r.sls_ship_dt)


@pytest.mark.parametrize("as_of", [dt.date(2024, 12, 31), dt.date(2020, 1, 1)])
def test_listed_orders_are_late_or_recent(spark, sf_dir, as_of):
    for r in warehouse_jobs.order_watchlist(spark, sf_dir, as_of).collect():
        assert r.overdue or r.recent
        assert r.days_overdue == ((as_of - r.sls_due_dt).days if r.overdue else None)
        assert not r.recent or 0 <= (as_of - r.sls_order_dt).days <= 30
