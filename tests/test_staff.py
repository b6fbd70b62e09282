"""Staff and pay jobs against their DuckDB SQL, and tree edge cases by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from stratum.operators.hierarchy import subtree_totals, tree_levels
from stratum.plans import staff, staff_sql
from tests.conftest import assert_same_rows

CASES = [
    (staff.staff_hierarchy_levels, staff_sql.STAFF_HIERARCHY_LEVELS_SQL),
    (staff.staff_top_manager, staff_sql.STAFF_TOP_MANAGER_SQL),
    (staff.staff_span_of_control, staff_sql.STAFF_SPAN_OF_CONTROL_SQL),
    (staff.staff_earning_more_than_manager, staff_sql.STAFF_EARNING_MORE_THAN_MANAGER_SQL),
    (staff.staff_above_department_average, staff_sql.STAFF_ABOVE_DEPARTMENT_AVERAGE_SQL),
    (staff.staff_nth_highest_salary, staff_sql.NTH_HIGHEST_SALARY_SQL),
    (staff.department_median_salary, staff_sql.DEPARTMENT_MEDIAN_SALARY_SQL),
    (staff.pay_history_report, staff_sql.PAY_HISTORY_REPORT_SQL),
    (staff.pay_rising_runs, staff_sql.PAY_RISING_RUNS_SQL),
    (staff.hires_by_month, staff_sql.HIRES_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, query):
    assert_same_rows(job(spark, sf_dir), query, sf_dir)


def test_tree_skips_cycles_and_missing_managers(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 99), (7, 8), (8, 7), (9, 6)]
    nodes = spark.createDataFrame(rows, "emp_id long, mgr_id long")
    levels = {r.emp_id: (r.root, r.level) for r in tree_levels(nodes, "emp_id", "mgr_id").collect()}
    assert levels == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (1, 4)}
    totals = {r.emp_id: (r.direct_reports, r.all_reports, r.max_depth_below)
              for r in subtree_totals(tree_levels(nodes, "emp_id", "mgr_id"), "emp_id", "mgr_id").collect()}
    assert totals[1] == (1, 4, 4) and totals[4] == (1, 1, 1) and totals[5] == (0, 0, 0)


def test_deep_chain(spark):
    depth = 300
    rows = [(1, None)] + [(i, i - 1) for i in range(2, depth + 1)]
    nodes = spark.createDataFrame(rows, "emp_id long, mgr_id long")
    levels = tree_levels(nodes, "emp_id", "mgr_id")
    assert levels.agg({"level": "max"}).first()[0] == depth - 1


def test_median_even_and_odd(spark, tmp_path):
    rows = [(i, f"n{i}", d, Decimal(s), dt.date(2020, 1, 1), None)
            for i, (d, s) in enumerate([(1, "100.00"), (1, "110.00"), (1, "100.01"), (2, "5.00")])]
    d = tmp_path / "t"
    spark.createDataFrame(rows, "emp_id long, full_name string, dept_id int, salary decimal(10,2), "
                                "hire_date date, mgr_id long").write.parquet(str(d / "staff.parquet"))
    out = {r.dept_id: r.median_salary for r in staff.department_median_salary(spark, str(d)).collect()}
    assert out == {1: Decimal("100.010"), 2: Decimal("5.000")}
