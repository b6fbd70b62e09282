"""Exact copies, compared with grouping the normalised texts in Python; the texts are made up for the test."""

import hashlib
import re

import pytest

from stratum.llm import exact_copies

SCHEMA = "doc_id long, text string, group_size string, kept int, _source string"
LONG = "long text " * 300_000


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 7, "s") for i, t in rows], SCHEMA)


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def test_every_document_names_the_first_of_its_equals(spark, tmp_path):
    texts = [None, "", " ", "a b", "a \t\n b", "a b", "A b", " a b", LONG, LONG.replace(" ", "  "), "only once"]
    rows = list(enumerate(texts + ["hot"] * 700 + [f"text {i}" for i in range(900)] + [f"text {i}" for i in range(50)]))
    frame(spark, rows).repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    groups = {}
    for i, t in rows:
        groups.setdefault(digest(t), []).append(i)
    found = exact_copies.document_copies(spark, str(tmp_path))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == [
        (i, groups[digest(t)][0], len(groups[digest(t)]), i == groups[digest(t)][0], digest(t)) for i, t in rows]


def test_one_of_each_text_stays_with_all_its_columns(spark):
    docs = frame(spark, [(5, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b"), (7, "c"), (7, "c"), (8, "d")])
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.schema == docs.schema
    # Without an id nothing tells equal rows apart, and rows of the same id stay together.
    assert sorted((r.text, r.doc_id, r.group_size) for r in kept.collect() if r.doc_id) == [
        ("a", 3, "x"), ("c", 7, "x"), ("c", 7, "x"), ("d", 8, "x")]
    assert kept.filter("doc_id IS NULL").count() == 2


def test_no_documents(spark):
    assert exact_copies.drop_exact_copies(frame(spark, [])).count() == 0


@pytest.mark.parametrize("largest", [exact_copies.LARGEST_FILTER, 1 << 15])
def test_unique_rows_mostly_fail_the_filter_and_repeated_ones_never_do(spark, monkeypatch, largest):
    monkeypatch.setattr(exact_copies, "LARGEST_FILTER", largest)
    rows = spark.range(20_000).selectExpr("id", "cast(if(id < 6000, id div 2, id) as string) AS key")
    tested = exact_copies.perhaps_repeated(rows, "key", "maybe")
    assert tested.filter("id < 6000 AND NOT maybe").count() == 0
    passed = tested.filter("id >= 6000 AND maybe").count() / 14_000
    assert passed < (0.03 if largest > 1 << 15 else 0.2)


def test_only_possible_copies_are_shuffled(spark):
    docs = frame(spark, [(i, str(i)) for i in range(50)])
    plan = exact_copies.perhaps_repeated(docs, "text", "maybe")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan
