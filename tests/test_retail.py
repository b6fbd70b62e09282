"""Retail time-series jobs against their DuckDB SQL, and calendar gaps by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from stratum.plans import retail, retail_sql
from tests.conftest import assert_same_rows

CASES = [
    (retail.retail_yearly_trend, retail_sql.RETAIL_YEARLY_TREND_SQL),
    (retail.retail_series_gap, retail_sql.RETAIL_SERIES_GAP_SQL),
    (retail.retail_share_of_group, retail_sql.RETAIL_SHARE_OF_GROUP_SQL),
    (retail.retail_month_share_of_year, retail_sql.RETAIL_MONTH_SHARE_OF_YEAR_SQL),
    (retail.retail_index_to_first_year, retail_sql.RETAIL_INDEX_TO_FIRST_YEAR_SQL),
    (retail.retail_moving_average_12m, retail_sql.RETAIL_MOVING_AVERAGE_12M_SQL),
    (retail.retail_year_to_date, retail_sql.RETAIL_YEAR_TO_DATE_SQL),
    (retail.retail_month_over_month, retail_sql.RETAIL_MONTH_OVER_MONTH_SQL),
    (retail.retail_same_month_last_year, retail_sql.RETAIL_SAME_MONTH_LAST_YEAR_SQL),
    (retail.retail_year_over_year, retail_sql.RETAIL_YEAR_OVER_YEAR_SQL),
    (retail.retail_month_year_pivot, retail_sql.RETAIL_MONTH_YEAR_PIVOT_SQL),
    (retail.retail_seasonal_baseline, retail_sql.RETAIL_SEASONAL_BASELINE_SQL),
    (retail.retail_fill_suppressed, retail_sql.RETAIL_FILL_SUPPRESSED_SQL),
    (retail.retail_log_growth, retail_sql.RETAIL_LOG_GROWTH_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, query):
    assert_same_rows(job(spark, sf_dir), query, sf_dir)


def _write(spark, tmp_path, rows):
    schema = ("sales_month date, naics_code string, kind_of_business string, "
              "reason_for_null string, sales decimal(12,2)")
    d = tmp_path / "tables"
    spark.createDataFrame(rows, schema).write.parquet(str(d / "retail_monthly.parquet"))
    return str(d)


def test_gaps_use_calendar_months(spark, tmp_path):
    rows = [
        (dt.date(2020, 1, 1), None, "K", None, Decimal("10.00")),
        (dt.date(2020, 1, 1), None, "K", None, Decimal("10.00")),  # repeated row
        (dt.date(2020, 2, 1), None, "K", "(S)", None),              # suppressed
        (dt.date(2020, 3, 1), None, "K", None, Decimal("30.00")),
        (dt.date(2021, 3, 1), None, "K", None, Decimal("60.00")),
    ]
    d = _write(spark, tmp_path, rows)
    mom = {r.sales_month: r for r in retail.retail_month_over_month(spark, d).collect()}
    assert mom[dt.date(2020, 3, 1)].prev_sales is None
    yoy = {r.sales_month: r for r in retail.retail_same_month_last_year(spark, d).collect()}
    assert yoy[dt.date(2021, 3, 1)].pct_change == 100.0
    ma = {r.sales_month: r for r in retail.retail_moving_average_12m(spark, d).collect()}
    assert ma[dt.date(2020, 3, 1)].months_in_window == 2 and ma[dt.date(2020, 3, 1)].moving_avg == 20.0
    assert ma[dt.date(2021, 3, 1)].months_in_window == 1 and ma[dt.date(2021, 3, 1)].moving_avg == 60.0
    fill = {r.sales_month: r for r in retail.retail_fill_suppressed(spark, d).collect()}
    assert fill[dt.date(2020, 2, 1)].filled_sales == Decimal("10.00") and fill[dt.date(2020, 2, 1)].was_filled
