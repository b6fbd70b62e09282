"""Score text quality with attention over passages, learned from document labels only.

A document is a bag of passages.  Each passage is encoded by the hashed byte pairs it holds; a gated
attention layer weighs the passages, and the weighted mean of their encodings gives the document's score.
So one bad passage can decide, though nobody labelled passages.  The network is small and is trained on a
bounded sample of labelled documents in one task; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.language import held_out
from stratum.llm.shared import distinct_texts, documents, draw_texts, store
from stratum.llm.words import byte_gram_counts, text_bytes
from stratum.sources.tables import read_table

PASSAGE_BYTES = 512
GRAM_BITS = 9
ENCODED, ATTENTION = 24, 12
SAMPLE_DOCUMENTS = 3000
SAMPLE_PASSAGES = 60_000
GOOD = 0.7


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the offset of each document; an empty text has one empty passage."""
    data, offsets = text_bytes(column)
    counts = np.maximum(-(-np.diff(offsets) // PASSAGE_BYTES), 1)
    first = np.append(0, np.cumsum(counts))
    inside = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    # Passages of a document are equally long, to within a byte.
    low = np.repeat(offsets[:-1], counts) + inside * np.repeat(np.diff(offsets), counts) // np.repeat(counts, counts)
    bounds = np.append(low, offsets[-1])
    return np.sqrt(byte_gram_counts(data, bounds, 2, GRAM_BITS)), first


@dataclass
class AttentionModel:
    """Weights by name: encoder ``e``, ``eb``; attention ``v``, ``u``, ``w``; output ``c``, ``cb``."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, seed: int = 0) -> AttentionModel:
        r = np.random.default_rng(seed)
        shapes = {"e": (1 << GRAM_BITS, ENCODED), "v": (ENCODED, ATTENTION), "u": (ENCODED, ATTENTION)}
        weights = {k: r.normal(0, 1 / np.sqrt(s[0]) if k != "e" else 1.0, s) for k, s in shapes.items()}
        return cls(weights | {"eb": np.zeros(ENCODED), "w": r.normal(0, 0.3, ATTENTION),
                              "c": r.normal(0, 0.3, ENCODED), "cb": np.zeros(1)})

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Layers for passages ``x``; document i holds passages ``first[i]:first[i + 1]``."""
        p, size = self.weights, np.diff(first)
        h = np.tanh(x @ p["e"] + p["eb"])
        gate, value = 1 / (1 + np.exp(-h @ p["u"])), np.tanh(h @ p["v"])
        raw = (gate * value) @ p["w"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first[:-1]), size))
        attention = raw / np.repeat(np.add.reduceat(raw, first[:-1]), size)
        pooled = np.add.reduceat(attention[:, None] * h, first[:-1])
        return {"h": h, "gate": gate, "value": value, "attention": attention, "pooled": pooled,
                "score": 1 / (1 + np.exp(-(pooled @ p["c"] + p["cb"])))}

    def gradients(self, x: np.ndarray, first: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        """Loss gradients for ``error``, the loss's slope against each document's log-odds."""
        p, size, f = self.weights, np.diff(first), self.forward(x, first)
        slope = np.repeat(error, size)[:, None] * p["c"]  # against the pooled encoding
        a, h = f["attention"], f["h"]
        by_attention = (slope * h).sum(1)
        raw = a * (by_attention - np.repeat(np.add.reduceat(a * by_attention, first[:-1]), size))
        inner = raw[:, None] * p["w"]
        gate = inner * f["value"] * f["gate"] * (1 - f["gate"])
        value = inner * f["gate"] * (1 - f["value"] ** 2)
        encoded = (a[:, None] * slope + gate @ p["u"].T + value @ p["v"].T) * (1 - h**2)
        return {"e": x.T @ encoded, "eb": encoded.sum(0), "u": h.T @ gate, "v": h.T @ value,
                "w": (f["gate"] * f["value"]).T @ raw, "c": f["pooled"].T @ error, "cb": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, first: np.ndarray, label: np.ndarray, epochs: int = 30, seed: int = 0) -> None:
        """Adam on batches of 64 documents; both labels carry the same total weight."""
        r, step = np.random.default_rng(seed), 0
        weight = np.where(label == 1, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9))
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for _ in range(epochs):
            for docs in np.array_split(r.permutation(len(label)), -(-len(label) // 64)):
                rows = np.concatenate([np.arange(first[d], first[d + 1]) for d in docs])
                own = np.append(0, np.cumsum(np.diff(first)[docs]))
                error = weight[docs] * (self.forward(x[rows], own)["score"] - label[docs]) / len(docs)
                step += 1
                for k, g in self.gradients(x[rows], own, error).items():
                    m, v = moments[k]
                    g = g + 1e-4 * self.weights[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def draw_labelled(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, seed: int = 0) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``sample`` different texts, drawn by a seeded hash.

    ``labels`` has ``doc_id`` and ``label``.  The draw is made from ids, hashes and lengths; only the texts drawn are
    read in full.  Both labels get half of the sample where they can fill it.  Texts are taken, in the order of their
    hashes, until they have ``SAMPLE_PASSAGES`` passages together.
    """
    size = F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / PASSAGE_BYTES)
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text"), size.alias("passages"))
    labelled = store(hashed.join(labels.filter("label IN (0, 1)").select("doc_id", F.col("label").cast("int")), "doc_id"),
                     "labelled-hashes")
    counts = distinct_texts(labelled, "label")
    share = F.when(F.col("label") == 1, sample / 2 / max(counts.get(1, 1), 1)).otherwise(sample / 2 / max(counts.get(0, 1), 1))
    # The sample is small, so one task can add up its passages.
    upto = F.sum("passages").over(Window.orderBy(F.xxhash64("text"), "doc_id"))
    drawn = draw_texts(labelled, "label", share, seed).withColumn("upto", upto).filter(F.col("upto") <= SAMPLE_PASSAGES)
    return docs.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", "label")), "doc_id").select("text", "label")


def train(labelled: DataFrame, seed: int = 0) -> AttentionModel | None:
    """Learn from every row of ``labelled``, which has ``text`` and ``label`` (0 or 1); one task fits the model.

    Without rows of both labels nothing can be learned and None is returned.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                x, first = passages(part.column(0))
                rows = [x[a:b].astype(np.float16).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.record_batch([pa.array(rows, pa.binary()), part.column(1)], names=["passages", "label"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        if group["label"].nunique() < 2:
            return pd.DataFrame({"name": [], "shape": [], "value": []}, dtype=object)
        bags = [np.frombuffer(b, np.float16).reshape(-1, 1 << GRAM_BITS) for b in group["passages"]]
        model = AttentionModel.new(seed)
        model.fit(np.concatenate(bags).astype(np.float32), np.append(0, np.cumsum([len(b) for b in bags])),
                  group["label"].to_numpy(np.float64))
        return pd.DataFrame({"name": list(model.weights), "shape": [list(v.shape) for v in model.weights.values()],
                             "value": [v.astype(np.float64).tobytes() for v in model.weights.values()]})

    rows = (labelled.select(F.col("text").cast("string"), F.col("label").cast("int")).mapInArrow(encode, "passages binary, label int")
            .withColumn("task", F.lit(0)).groupBy("task").applyInPandas(fit, "name string, shape array<int>, value binary").collect())
    return AttentionModel({r["name"]: np.frombuffer(r["value"]).reshape(r["shape"]) for r in rows}) if rows else None


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """(doc_id, score) for every row, from all passages of its text; null counts as empty.

    Without a model every score is 0.5.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 128):
                batch = whole.slice(at, 128)
                score = model.forward(*passages(batch.column(1)))["score"] if model else np.full(batch.num_rows, 0.5)
                yield pa.record_batch([batch.column(0), pa.array(score, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train(draw_labelled(docs.filter(~held_out(4, 2)), labels))
    return score_quality(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
