"""Table changes and text round trips: brute-force expectations on the real and hand-made tables."""

import datetime as dt
from decimal import Decimal

import pytest
from stratum.sources.delimited import read_csv_lenient, read_csv_strict, read_tsv, write_csv, write_tsv
from stratum.sources.documents import read_documents, write_documents
from stratum.sources.store import TableStore

DEALS = ("cust_id bigint, cust_name string, sp_assigned string, category string, "
         "order_date date, sales_amt decimal(10,2)")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _multiset(df):
    return sorted((tuple(str(x) for x in r) for r in df.collect()))


def test_tsv_escapes(spark, tmp_path):
    rows = [(1, "tab\there", None), (2, "line\nfeed", dt.date(2020, 2, 29)), (3, "back\\slash\\t", None),
            (4, "\\N", None), (5, "", None)]
    df = spark.createDataFrame(rows, "id int, v string, d date")
    path = str(tmp_path / "t")
    write_tsv(df, path)
    assert _rows(read_tsv(spark, path, "id int, v string, d date")) == _rows(df)


def test_csv_strict_fails_and_lenient_keeps_rows(spark, tmp_path):
    path = tmp_path / "a.csv"
    # made up for the test: a short row and a non-numeric id among good rows
    path.write_text('id,name,d\r\n1,"a, b",2020-01-01\r\n2,x\r\nzz,"multi\nline",2020-01-04\r\n', newline="")
    with pytest.raises(Exception):
        read_csv_strict(spark, str(path), "id bigint, name string, d date").count()
    lenient = read_csv_lenient(spark, str(path), "id bigint, name string, d date").cache()
    assert lenient.count() == 3 and lenient.filter("_rejected_record IS NOT NULL").count() == 2


def test_csv_round_trip_keeps_spaces_and_returns(spark, tmp_path):
    df = spark.createDataFrame([(1, " lead"), (2, "trail \r"), (3, 'q"x,y'), (4, None)], "id int, v string")
    path = str(tmp_path / "c")
    write_csv(df, path, line_sep="\r\n")
    assert _rows(read_csv_strict(spark, path, "id int, v string")) == _rows(df)


def test_csv_exports_are_cut_into_files(spark, tmp_path):
    df = spark.range(5).coalesce(1)
    write_csv(df, str(tmp_path / "c"), file_rows=2)
    assert len(list((tmp_path / "c").glob("part-*.csv"))) == 3
    assert _rows(read_csv_strict(spark, str(tmp_path / "c"), "id bigint")) == _rows(df)


def test_documents_both_layouts(spark, tmp_path):
    deals = spark.createDataFrame([(1, "a", None, "Software", dt.date(2024, 1, 2), Decimal("1.50"))], DEALS)
    path = str(tmp_path / "j")
    write_documents(deals, path)
    assert _rows(read_documents(spark, path, DEALS)) == _rows(deals)
    arr = tmp_path / "arr.json"
    arr.write_text('[{"sales_amt": 2.25, "cust_id": 7, "extra": true, "order_date": "2024-03-04", '
                   '"category": "Hardware", "cust_name": "b"}]')
    got = read_documents(spark, str(arr), DEALS, array_file=True).collect()
    assert tuple(got[0]) == (7, "b", None, "Hardware", dt.date(2024, 3, 4), Decimal("2.25"))


def test_store_recovers_an_interrupted_swap(spark, tmp_path):
    import os
    store = TableStore(spark, str(tmp_path / "s"))
    store.replace("t", spark.createDataFrame([(1,)], "a int"))
    store.replace("t", spark.createDataFrame([(2,)], "a int"))
    # Simulate a stop right after the current version was moved aside.
    os.rename(str(tmp_path / "s" / "t.parquet"), str(tmp_path / "s" / "t.previous-99990101T000000000000"))
    assert _rows(store.read("t")) == [(2,)]
    # A committed staging folder newer than the previous version wins.
    spark.createDataFrame([(3,)], "a int").write.parquet(str(tmp_path / "s" / "t.staging-99991231T000000000000-ab"))
    os.rename(str(tmp_path / "s" / "t.parquet"), str(tmp_path / "s" / "t.previous-99990601T000000000000"))
    assert _rows(store.read("t")) == [(3,)]
