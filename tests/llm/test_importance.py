"""Importance resampling, compared with the same rules written plainly; the texts are made up for the test."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from stratum.llm import importance

SCHEMA = "doc_id long, text string, score string, rank int"


def plain(docs, target, longest, percent=10, least=20):
    """Every rule as stated, one text after the other."""
    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
        return len(w), [crc32(r.encode()) % 10_000 for r in runs]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([x for _, x in docs], target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = {}
    for i, text in docs:
        words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words]
    long = sorted((i for i in rows if rows[i][4] >= least), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(long[:percent * len(long) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


def texts(count, seed=0):
    r = random.Random(seed)
    names = ["Éa", "the", "THE", "x9", "of", *(f"w{i}" for i in range(400))]
    return [r.choice(" -,\n").join(r.choices(names, k=r.randint(10, 60))) for _ in range(count)]


@pytest.mark.parametrize("longest", [1, 2])
def test_scores_and_ranks_equal_the_plain_rules(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "BLOCK_BYTES", 100)
    monkeypatch.setattr(importance, "FREQUENT", 50)
    docs = list(enumerate([None, "", "...", "one", *texts(200), "big Text " * 200_000]))
    target = [None, "", *texts(20, 1)]
    found = importance.resample(
        spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA).repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"), longest=longest).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found} == plain(docs, target, longest)


def test_frequent_features_change_no_bucket():
    words = [b"a", b"b", b"c", b"a", b"b"]
    known = importance.Features(2, words=importance._WordStates({b"a": crc32(b"a")}), pairs={(b"a", b"b"): crc32(b"a b") % 10_000})
    expected = [crc32(f) % 10_000 for f in [*words, b"a b", b"b c", b"c a", b"a b"]]
    assert known.of(words, None).tolist() == importance.Features(2).of(words, None).tolist() == expected
    assert importance.Features(2).of([b"b"], b"a").tolist() == [crc32(b"b") % 10_000, crc32(b"a b") % 10_000]
    with pytest.raises(ValueError):
        importance.Features(3)


def test_rows_without_an_id_and_empty_tables(spark):
    target = spark.createDataFrame([], "text string")
    assert importance.resample(spark.createDataFrame([], SCHEMA), target).count() == 0
    long = "word " * 30
    docs = spark.createDataFrame([(None, long, "", 0), (None, long, "", 0), *((i // 2, long, "", 0) for i in range(20))], SCHEMA)
    found = importance.resample(docs, target, percent=50).collect()
    assert len(found) == 22 and sorted(r.rank for r in found if r["rank"]) == list(range(1, 11))
    assert all(r.score is None and r["rank"] is None for r in found if r.doc_id is None)


def test_gains_favour_buckets_of_the_target():
    gains = importance.bucket_gains(np.array([10, 10, 0]), np.array([20, 0, 0]))
    assert gains[0] > gains[2] > gains[1]
