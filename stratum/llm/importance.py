"""Draw the documents that look most like a target text collection, by importance resampling.

Runs of words are hashed to buckets with CRC-32.  A bucket's gain says how much more common it is in the target
than in the corpus; a document's weight is the mean gain of its features.  Adding Gumbel noise, made from a hash of
the document's id, and taking the highest scores draws documents without replacement in proportion to the weights.

A few frequent words and pairs make up most of a text.  Their CRC states and buckets are broadcast as tables of
bounded size; all other features take the CRC of their bytes.  Both ways give the same buckets, so which features
are in the tables matters to speed alone, and the bucket totals are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.shared import documents, store
from stratum.operators.keys import surrogate_key
from stratum.sources.tables import read_table

BUCKETS = 10_000
SEED = 2024
LEAST_WORDS = 20
DRAWN_PERCENT = 10
FREQUENT = 20_000  # entries of each broadcast table
COUNTED = 500_000  # features that a task counts at once while it looks for frequent ones
BLOCK_BYTES = 1 << 20

# Words are runs of digits, lower-case letters and bytes of non-ASCII characters; A-Z count as a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class _WordStates(dict):
    """CRC-32 by word; words outside the table are computed and not kept."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


@dataclass
class Features:
    """Turns words into buckets.  ``longest`` is 1 for single words, 2 for words and pairs of neighbours."""

    longest: int = 1
    buckets: int = BUCKETS
    words: _WordStates | None = None  # frequent words to their CRC states
    pairs: dict[tuple[bytes, bytes], int] | None = None  # frequent pairs to their buckets

    def __post_init__(self) -> None:
        if self.longest not in (1, 2):
            raise ValueError("features are runs of one or two words")
        self.words, self.pairs = self.words or _WordStates(), self.pairs or {}

    def of(self, words: list[bytes], before: bytes | None) -> np.ndarray:
        """The buckets of ``words`` and, if asked for, of each pair; ``before`` is the word ahead of them."""
        states = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        if self.longest == 1:
            return states % self.buckets
        first = words[:-1] if before is None else [before, *words[:-1]]
        pairs = (self._pair(pair) for pair in zip(first, words[len(words) - len(first):], strict=True))
        return np.append(states % self.buckets, np.fromiter(pairs, np.int64, len(first)))

    def _pair(self, pair: tuple[bytes, bytes]) -> int:
        known = self.pairs.get(pair)
        return crc32(b" " + pair[1], self.words[pair[0]]) % self.buckets if known is None else known


def word_blocks(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists of about a megabyte of text; null has none."""
    data, at = (text or b"").translate(_WORD_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        if words := data[at:end].split():
            yield words
        at = end


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text").cast("string").cast("binary").alias("text"))


def frequent_features(tables: list[DataFrame], longest: int, limit: int = FREQUENT) -> Features:
    """Tables of the most frequent words and pairs of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def most() -> pa.RecordBatch:
            top = counts.most_common(limit)
            counts.clear()
            return pa.record_batch([pa.array([k for k, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())],
                                   names=["feature", "n"])

        for batch in batches:
            for text in batch.column(0):
                for words in word_blocks(text.as_py()):
                    counts.update(words)
                    if longest == 2:
                        counts.update(a + b" " + b for a, b in zip(words, words[1:]))
                    if len(counts) > COUNTED:
                        yield most()
        yield most()

    found = (_union(tables).mapInArrow(count, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n")))
    is_pair = F.expr("position(unhex('20') IN feature) > 0")

    def top(which: Column) -> list[bytes]:
        return [bytes(r.feature) for r in found.filter(which).orderBy(F.desc("n"), "feature").limit(limit).collect()]

    words = _WordStates({w: crc32(w) for w in top(~is_pair)})
    pairs = {tuple(p.split(b" ")): crc32(p) % BUCKETS for p in top(is_pair)} if longest == 2 else {}
    return Features(longest, BUCKETS, words, pairs)


def _union(tables: list[DataFrame]) -> DataFrame:
    texts = _texts(tables[0])
    for table in tables[1:]:
        texts = texts.unionAll(_texts(table))
    return texts


def bucket_totals(docs: DataFrame, features: Features) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                before = None
                for words in word_blocks(text.as_py()):
                    totals += np.bincount(features.of(words, before), minlength=features.buckets)
                    before = words[-1]
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    totals = np.zeros(features.buckets, np.int64)
    counted = _texts(docs).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in counted.collect():  # one row per bucket at most
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of each bucket's share in the target over its share in the corpus, rounded down."""
    size, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(map(float, corpus), map(float, target), strict=True)], np.int64)


def document_weights(docs: DataFrame, features: Features, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for every row; a text without words has weight 0."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column(1)):
                before, total = None, 0
                for words in word_blocks(text.as_py()):
                    found = features.of(words, before)
                    rows[:2, i] += len(words), len(found)
                    total += int(gains[found].sum())
                    before = words[-1]
                rows[2, i] = total // max(rows[1, i], 1)
            yield pa.record_batch([batch.column(0), *map(pa.array, rows)], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(key: Column | str, seed: int = SEED) -> Column:
    """Thousand times a Gumbel-distributed number, fixed by ``seed`` and ``key``, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             longest: int = 1, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, likest to the texts of ``target`` first.

    Returns (doc_id, n_words, n_features, weight, score, rank) for every row of ``docs``; ``rank`` is null for
    those not drawn, and other columns are not read.  Equal scores go to the smaller ``doc_id``.  Rows without an
    id have no score and are never drawn; rows that repeat an id are drawn one by one.  Null and empty texts have
    no words.  With an empty ``target`` all weights depend on the corpus alone.
    """
    features = frequent_features([docs, target], longest)
    gains = bucket_gains(bucket_totals(docs, features), bucket_totals(target, features))
    scored = store(document_weights(docs, features, gains)
                   .withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)), "importance")
    eligible = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    drawn = scored.filter(eligible).count() * percent // 100
    ranked = surrogate_key(scored.filter(eligible), [F.desc("score"), "doc_id"], "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.filter(~eligible).withColumn("rank", F.lit(None).cast("long"))))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents that is likest to the benchmark texts, and every document's score."""
    return resample(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
