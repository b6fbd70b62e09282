"""Restartable streams over files that arrive in batches: nothing lost, nothing repeated."""

import datetime as dt
import os
from decimal import Decimal

from stratum.plans.warehouse import silver_crm_sales
from stratum.streaming.jobs import run_to_end, start_sales_silver_stream, start_staff_audit_stream

SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
         "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")


def _arrive(spark, rows, schema, staging, source, name):
    """Write rows to a staging folder, then move the data files into the watched folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(staging, name))
    os.makedirs(source, exist_ok=True)
    for f in os.listdir(os.path.join(staging, name)):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staging, name, f), os.path.join(source, f"{name}-{f}"))


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_sales_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    staging, source = str(tmp_path / "staging"), str(tmp_path / "source")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    first = [("SO1", "P1", 1, 20240105, 20240107, 20240110, 10, 2, 5),
             ("SO1", "P1", 1, 20240105, 20240107, 20240110, 10, 2, 5)]   # a repeated raw line
    second = [("SO2", "P2", 2, 20240230, 0, 20240310, None, 3, 4),
              ("SO3", "P3", 3, 20240301, 20240302, 20240303, 7, 2, -3)]
    _arrive(spark, first, SALES, staging, source, "b0")
    run_to_end(start_sales_silver_stream(spark, source, sink, ckpt), 300)
    _arrive(spark, second, SALES, staging, source, "b1")
    run_to_end(start_sales_silver_stream(spark, source, sink, ckpt), 300)
    run_to_end(start_sales_silver_stream(spark, source, sink, ckpt), 300)   # nothing new
    expected = silver_crm_sales(spark.createDataFrame(first + second, SALES))
    assert _rows(spark.read.parquet(sink)) == _rows(expected)


def test_audit_stream_logs_each_arrival_once(spark, tmp_path):
    staging, source = str(tmp_path / "staging"), str(tmp_path / "source")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    schema = "emp_id bigint, full_name string, dept_id int, salary decimal(10,2), hire_date date, mgr_id bigint"
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(minutes=5)
    _arrive(spark, [(1, "A", 1, Decimal("1.00"), dt.date(2020, 1, 1), None)], schema, staging, source, "b0")
    run_to_end(start_staff_audit_stream(spark, source, sink, ckpt), 300)
    _arrive(spark, [(2, "B", 1, None, dt.date(2021, 1, 1), 1)], schema, staging, source, "b1")
    run_to_end(start_staff_audit_stream(spark, source, sink, ckpt), 300)
    out = spark.read.parquet(sink).collect()
    assert sorted(r.emp_id for r in out) == [1, 2]
    assert all(r.insert_time is not None and r.insert_time >= before for r in out)
