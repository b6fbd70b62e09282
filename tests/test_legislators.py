"""Legislator cohort jobs against their DuckDB SQL, and edge cases by hand."""

import datetime as dt

import pytest

from stratum.plans import legislators as leg
from stratum.plans import legislators_sql as sql
from tests.conftest import assert_same_rows

CASES = [
    (leg.legislator_first_term, sql.LEGISLATOR_FIRST_TERM_SQL),
    (leg.retention_by_term_start, sql.RETENTION_BY_TERM_START_SQL),
    (leg.retention_by_year_end, sql.RETENTION_BY_YEAR_END_SQL),
    (leg.retention_by_first_year, sql.RETENTION_BY_FIRST_YEAR_SQL),
    (leg.retention_by_century, sql.RETENTION_BY_CENTURY_SQL),
    (leg.retention_by_first_state, sql.RETENTION_BY_FIRST_STATE_SQL),
    (leg.retention_pivot, sql.RETENTION_PIVOT_SQL),
    (leg.party_runs, sql.PARTY_RUNS_SQL),
    (leg.party_switch_and_back, sql.PARTY_SWITCH_AND_BACK_SQL),
    (leg.continuous_service_streaks, sql.CONTINUOUS_SERVICE_STREAKS_SQL),
    (leg.latest_term_party, sql.LATEST_TERM_PARTY_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, query):
    assert_same_rows(job(spark, sf_dir), query, sf_dir)


SCHEMA = ("id_bioguide string, term_number int, term_type string, term_start date, "
          "term_end date, state string, district int, party string")


def _tables(spark, tmp_path, rows):
    d = tmp_path / "t"
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(d / "legislator_terms.parquet"))
    return str(d)


def test_year_end_rules(spark, tmp_path):
    rows = [
        ("A", 1, "rep", dt.date(2000, 1, 3), dt.date(2002, 1, 3), "X", 1, "P"),
        ("A", 1, "rep", dt.date(2000, 1, 3), dt.date(2002, 1, 3), "X", 1, "P"),   # copy
        ("A", 2, "rep", dt.date(2004, 1, 3), None, "X", 1, "Q"),                  # open term
        ("B", 1, "sen", dt.date(2000, 3, 1), dt.date(2000, 2, 1), "Y", None, None),  # inverted
    ]
    d = _tables(spark, tmp_path, rows)
    out = {r.period: (r.cohort_retained, r.cohort_size) for r in leg.retention_by_year_end(spark, d).collect()}
    assert out == {0: (2, 2), 1: (1, 2)}


def test_runs_treat_null_as_a_value(spark, tmp_path):
    rows = [
        ("A", 1, "rep", dt.date(2000, 1, 3), dt.date(2002, 1, 3), "X", 1, "P"),
        ("A", 2, "rep", dt.date(2002, 1, 3), dt.date(2004, 1, 3), "X", 1, None),
        ("A", 3, "rep", dt.date(2004, 1, 3), dt.date(2006, 1, 3), "X", 1, None),
        ("A", 4, "rep", dt.date(2010, 1, 3), dt.date(2012, 1, 3), "X", 1, "P"),
    ]
    d = _tables(spark, tmp_path, rows)
    runs = sorted((r.run_start, r.party, r.terms) for r in leg.party_runs(spark, d).collect())
    assert runs == [(dt.date(2000, 1, 3), "P", 1), (dt.date(2002, 1, 3), None, 2),
                    (dt.date(2010, 1, 3), "P", 1)]
    streaks = sorted((r.streak_start, r.terms) for r in leg.continuous_service_streaks(spark, d).collect())
    assert streaks == [(dt.date(2000, 1, 3), 3), (dt.date(2010, 1, 3), 1)]
    assert leg.party_switch_and_back(spark, d).count() == 0
