"""Quality scores on documents and labels made up for the test."""

import random
from zlib import crc32

import pytest

from stratum.llm import quality

GOOD, BAD = "the reader finds a clear sentence here and another one there ", "$$ WIN %% ## 1000 @@ !!! *** ~~ "


def tables(spark, folder, flip):
    """A third of all documents is one text, and one text is very long."""
    r = random.Random(1)
    docs, labels = [], []
    for i in range(600):
        good = i % 2
        text = GOOD * 8 if i % 3 == 0 else "".join(r.choices((GOOD, BAD)[1 - good] + " ab", k=r.randint(50, 900)))
        held = crc32(str(i).encode()) % 4 == 2
        docs.append((i, None if i == 7 else text * 4000 if i == 8 else text))
        labels.append((i, (1 if i % 3 == 0 else good) ^ (flip and held)))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), dict(labels)


def test_held_out_labels_change_no_score_and_are_mostly_met(spark, tmp_path):
    results = []
    for flip in (False, True):
        folder, labels = tables(spark, tmp_path / str(flip), flip)
        found = quality.document_quality(spark, folder)
        assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
        results.append({r.doc_id: r for r in found.collect()})
        if not flip:
            held = [r for i, r in results[0].items() if r.held_out]
            assert len(results[0]) == 600 and all(r.held_out == (crc32(str(i).encode()) % 4 == 2) for i, r in results[0].items())
            assert sum((r.score > 0.5) == labels[r.doc_id] for r in held) / len(held) > 0.95
    assert {i: r.score for i, r in results[0].items()} == pytest.approx({i: r.score for i, r in results[1].items()})


def test_a_text_is_drawn_once_and_passages_are_bounded(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "copy" if i < 500 else f"text {i}") for i in range(600)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS label")
    assert quality.draw_labelled(docs, labels, 10_000).filter("text = 'copy'").count() == 2  # once per label
    monkeypatch.setattr(quality, "SAMPLE_PASSAGES", 30)
    assert quality.draw_labelled(docs, labels, 10_000).count() == 30
