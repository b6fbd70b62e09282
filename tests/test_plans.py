"""Plan checks over every job, and results that do not depend on partitioning."""

import inspect

import pytest

from stratum.plans import deals, events, legislators, places, quality, retail, sales_insights, staff, warehouse_jobs
from tests.conftest import _key, _norm

MODULES = [deals, events, legislators, places, quality, retail, sales_insights, staff, warehouse_jobs]
# Operators that would mean per-row Python or a product of two inputs.
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _jobs():
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found.append(fn)
    return found


JOBS = _jobs()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_job_is_checked():
    assert len(JOBS) > 90


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j in JOBS])
def test_plan_has_no_python_or_cartesian_operators(spark, job):
    import os
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(job(spark, small))
    assert not [op for op in FORBIDDEN if op in plan], plan[:2000]


def test_date_range_reaches_the_scan(spark, sf_dir):
    plan = _plan(warehouse_jobs.line_average_price(spark, sf_dir, year=2023))
    assert "GreaterThanOrEqual(sls_order_dt,20230101)" in plan


@pytest.mark.parametrize("job", [warehouse_jobs.customer_order_summary, warehouse_jobs.product_revenue_ranks,
                                 legislators.retention_by_first_state, staff.pay_history_report,
                                 warehouse_jobs.repeat_product_runs, warehouse_jobs.gold_dim_customers])
def test_same_result_with_other_partition_counts(spark, sf_dir, job):
    def rows(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return sorted((tuple(_norm(v) for v in r) for r in job(spark, sf_dir).collect()), key=_key)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows(3) == rows(13)
