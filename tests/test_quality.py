"""Quality checks against their DuckDB SQL, and hand-made dirty values."""

import pytest

from stratum.operators.quality import hidden_characters, key_problems
from stratum.plans import quality, quality_sql
from tests.conftest import assert_same_rows

CASES = [
    (quality.check_duplicate_keys, quality_sql.CHECK_DUPLICATE_KEYS_SQL),
    (quality.check_unwanted_spaces, quality_sql.CHECK_UNWANTED_SPACES_SQL),
    (quality.check_code_domains, quality_sql.CHECK_CODE_DOMAINS_SQL),
    (quality.check_sales_rules, quality_sql.CHECK_SALES_RULES_SQL),
    (quality.check_product_rules, quality_sql.CHECK_PRODUCT_RULES_SQL),
    (quality.check_birthdates, quality_sql.CHECK_BIRTHDATES_SQL),
    (quality.profile_table_shape, quality_sql.PROFILE_TABLE_SHAPE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, query):
    assert_same_rows(job(spark, sf_dir), query, sf_dir)


@pytest.mark.parametrize("scale", ["odd"])
def test_checks_run_on_odd_rows(spark, scale):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    for job, query in CASES:
        assert_same_rows(job(spark, d), query, d)


def test_hidden_characters_by_hand(spark):
    rows = [("ok",), (" lead",), ("trail ",), ("cr\r",), ("nbsp ",), ("zw​",), (None,), ("tab\tin",)]
    df = spark.createDataFrame(rows, "v string")
    out = {r.value: r.value_hex for r in hidden_characters(df, "t").collect()}
    assert set(out) == {" lead", "trail ", "cr\r", "tab\tin"}
    assert out["cr\r"] == "63720D"


def test_key_problems_by_hand(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("",), ("  ",), (" x",)], "k string")
    out = {r.key_value: r.row_count for r in key_problems(df, "t", "k").collect()}
    assert out == {"a": 2, None: 1, "": 1, "  ": 1}
