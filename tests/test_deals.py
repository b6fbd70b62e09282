"""Lead and deal reports against their DuckDB SQL and small hand-made cases."""

import datetime as dt
from decimal import Decimal

import pytest

from stratum.plans import deals, deals_sql
from tests.conftest import assert_same_rows

CASES = [
    (deals.region_state_sales_rollup, deals_sql.REGION_STATE_SALES_ROLLUP_SQL),
    (deals.leads_monthly_trend, deals_sql.LEADS_MONTHLY_TREND_SQL),
    (deals.monthly_leads_sales_report, deals_sql.MONTHLY_LEADS_SALES_REPORT_SQL),
    (deals.quota_attainment, deals_sql.QUOTA_ATTAINMENT_SQL),
    (deals.persons_without_sale, deals_sql.PERSONS_WITHOUT_SALE_SQL),
    (deals.city_sales_by_month, deals_sql.CITY_SALES_BY_MONTH_SQL),
    (deals.region_sales_by_month, deals_sql.REGION_SALES_BY_MONTH_SQL),
    (deals.category_sales_by_month_name, deals_sql.CATEGORY_SALES_BY_MONTH_NAME_SQL),
    (deals.lead_to_deal_days, deals_sql.LEAD_TO_DEAL_DAYS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, query):
    assert_same_rows(job(spark, sf_dir), query, sf_dir)


LEAD_SCHEMA = ("cust_id bigint, cust_name string, sector string, city string, state string, "
               "postal_code bigint, region string, sp_assigned string, lead_date date")
DEAL_SCHEMA = ("cust_id bigint, cust_name string, sp_assigned string, category string, "
               "order_date date, sales_amt decimal(10,2)")


def test_growth_needs_adjacent_month(spark):
    leads = spark.createDataFrame([
        (1, "a", None, "c", "s", None, "r", "p", dt.date(2024, 1, 5)),
        (1, "a", None, "c", "s", None, "r", "p", dt.date(2024, 1, 5)),  # repeated row
        (2, "b", None, "c", "s", None, "r", "p", dt.date(2024, 1, 9)),
        (3, "b", None, "c", "s", None, "r", "p", dt.date(2024, 3, 9)),
        (4, "b", None, "c", "s", None, "r", "p", dt.date(2024, 4, 9)),
    ], LEAD_SCHEMA)
    out = {(r.lead_year, r.lead_month): r for r in deals.monthly_lead_counts(leads).collect()}
    assert out[(2024, 1)].leads == 2
    assert out[(2024, 3)].growth_pct is None
    assert out[(2024, 4)].growth_pct == 0.0


def test_rollup_labels_and_null_amounts(spark):
    leads = spark.createDataFrame([
        (1, "a", None, "c1", "S1", None, "R1", "p", dt.date(2024, 1, 5)),
        (2, "b", None, "c2", "S2", None, "R1", "p", dt.date(2024, 1, 5)),
    ], LEAD_SCHEMA)
    d = spark.createDataFrame([
        (1, "a", "p", "Software", dt.date(2024, 2, 1), Decimal("10.50")),
        (1, "a", "p", "Software", dt.date(2024, 2, 1), None),
        (2, "b", "p", "Hardware", dt.date(2024, 2, 1), Decimal("-1.00")),
        (None, "x", "p", "Hardware", dt.date(2024, 2, 1), Decimal("99.00")),
    ], DEAL_SCHEMA)
    out = {(r.region, r.state): (r.state_sales, r.conversion_count)
           for r in deals.region_state_rollup(leads, d).collect()}
    assert out[("R1", "S1")] == (Decimal("10.50"), 2)
    assert out[("R1", "ALL STATES")] == (Decimal("9.50"), 3)
    assert out[("ALL REGIONS", "ALL STATES")] == (Decimal("9.50"), 3)


def test_roster_and_leads_without_deals(spark, sf_dir):
    assert_same_rows(deals.sales_person_roster(spark, sf_dir), deals_sql.SALES_PERSON_ROSTER_SQL, sf_dir)
    assert_same_rows(deals.leads_without_deals(spark, sf_dir), deals_sql.LEADS_WITHOUT_DEALS_SQL, sf_dir)


def test_deal_amount_report_by_brute_force(spark, sf_dir):
    from decimal import ROUND_HALF_UP
    rows = spark.read.parquet(f"{sf_dir}/won_deals.parquet").select("sp_assigned", "sales_amt").collect()
    totals = {}
    for r in rows:
        if r.sales_amt is not None:
            totals[r.sp_assigned] = totals.get(r.sp_assigned, Decimal(0)) + r.sales_amt
        else:
            totals.setdefault(r.sp_assigned, None)
    overall = sum(v for v in totals.values() if v is not None)
    out = {r.sales_person: r for r in deals.deal_amount_report(spark, sf_dir).collect()}
    assert set(out) == set(totals)
    for person, total in totals.items():
        row = out[person]
        if total is None:
            assert row.sales_text is None
            continue
        assert row.sales_text == f"{total:,.2f}"
        share = (Decimal(100) * total / overall).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert row.share_text == f"{share}%"
        assert len(row.label) == 20


def test_not_in_follows_sql(spark):
    from stratum.operators.changes import not_in
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    vals = spark.createDataFrame([(2,)], "v int")
    assert sorted(r.k for r in not_in(df, "k", vals, "v").collect()) == [1]
    with_null = spark.createDataFrame([(2,), (None,)], "v int")
    assert not_in(df, "k", with_null, "v").count() == 0
    empty = spark.createDataFrame([], "v int")
    assert not_in(df, "k", empty, "v").count() == 3
