"""JSON properties to typed rows."""

from stratum.plans import events, events_sql
from stratum.sources.documents import json_column_to_rows
from tests.conftest import assert_same_rows


def test_event_properties_match_sql(spark, sf_dir):
    assert_same_rows(events.event_properties(spark, sf_dir), events_sql.EVENT_PROPERTIES_SQL, sf_dir)


def test_arrays_become_rows_and_bad_text_is_null(spark):
    df = spark.createDataFrame([(1, '[{"a": 1, "b": "x"}, {"a": 2}]'), (2, "[]"), (3, "not json"), (4, None)],
                               "id int, j string")
    out = sorted((r.id, r.a, r.b) for r in json_column_to_rows(df, "j", "array<struct<a:int,b:string>>",
                                                                ["id"]).collect())
    assert out == [(1, 1, "x"), (1, 2, None), (2, None, None), (3, None, None), (4, None, None)]
