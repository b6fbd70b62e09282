"""Identify the language of a text in two steps: its family first, then the language within it.

Families are separated, and the languages of one family from each other, by linear support vector
machines that each compare two classes.  A text is the share of every hashed run of three bytes.  The
machines are trained in parallel, one task per pair of classes, on a bounded sample per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.shared import distinct_texts, documents, draw_texts, store
from stratum.llm.words import byte_gram_counts, text_bytes

# Families of ISO 639-1 codes; a language not listed is a family of its own.
FAMILIES = {
    "romance": "fr es it pt ro ca gl oc",
    "germanic": "en de nl sv da no nb nn is af",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk bs",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz",
    "indo-aryan": "hi ur bn mr gu pa ne",
    "semitic": "ar he mt am",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

GRAM_BYTES, GRAM_BITS = 3, 11
SAMPLE_PER_LANGUAGE = 800
UNKNOWN = "und"


def text_features(column: pa.Array) -> np.ndarray:
    """Square roots of byte-run shares, which keeps frequent runs from drowning the others."""
    data, offsets = text_bytes(column)
    return np.sqrt(byte_gram_counts(data, offsets, GRAM_BYTES, GRAM_BITS))


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 128):
            batch = whole.slice(at, 128)
            rows = [x.tobytes() for x in text_features(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.binary())], names=["lang", "features"])


def separating_plane(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights and bias of a linear SVM with squared hinge loss; ``y`` is -1 or 1, classes count alike."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    plane = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 * float((weight * (x * x).sum(1)).sum()) + penalty)
    for step in range(steps):  # accelerated gradient descent
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (weight * y * slack))
        ahead = new + step / (step + 3) * (new - plane)
        plane = new
    return plane


def train(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, seed: int = 0) -> dict[tuple, np.ndarray]:
    """Separating planes by pair of classes, learned from ``text`` and ``lang``.

    About ``sample`` different texts of each language are drawn by a seeded hash of the text; copies of a
    text count once, and rows without a language are left out.  The number of languages is taken to be
    small, as languages are.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = distinct_texts(labelled, "lang")
    if not counts:
        return {}
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, sample / n))])
    family = {lang: FAMILY_OF.get(lang, lang) for lang in counts}
    pairs = [("family", a, b) for a, b in combinations(sorted(set(family.values())), 2)]
    pairs += [("language", a, b) for a, b in combinations(sorted(counts), 2) if family[a] == family[b]]
    if not pairs:  # a single language
        return {("language", lang, lang): np.zeros((1 << GRAM_BITS) + 1, np.float32) for lang in counts}
    tasks = [(i, lang, side) for i, (level, a, b) in enumerate(pairs) for lang in counts
             for side, name in ((-1, a), (1, b)) if (family[lang] if level == "family" else lang) == name]
    spark = labelled.sparkSession
    sampled = store(draw_texts(labelled, "lang", share[F.col("lang")], seed)
                    .mapInArrow(_feature_batches, "lang string, features binary"), "language-sample")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        x = np.frombuffer(b"".join(group["features"]), np.float32).reshape(len(group), -1)
        plane = separating_plane(x, group["side"].to_numpy(np.float32))
        return pd.DataFrame({"pair": group["pair"][:1], "plane": [plane.tobytes()]})

    rows = (sampled.join(F.broadcast(spark.createDataFrame(tasks, "pair int, lang string, side int")), "lang")
            .groupBy("pair").applyInPandas(fit, "pair int, plane binary").collect())
    planes = {pairs[r["pair"]]: np.frombuffer(r["plane"], np.float32) for r in rows}
    # A family of one language is that language.
    alone = {f: [x for x in counts if family[x] == f] for f in set(family.values())}
    return planes | {("language", v[0], v[0]): np.zeros((1 << GRAM_BITS) + 1, np.float32)
                     for v in alone.values() if len(v) == 1}


def _vote(x: np.ndarray, planes: dict[tuple[str, str], np.ndarray]) -> tuple[list[str], np.ndarray]:
    """Classes and each row's share of belief in them: the product of its pairwise chances."""
    names = sorted({n for pair in planes for n in pair})
    belief = np.zeros((len(x), len(names)))
    for (a, b), plane in planes.items():
        if a != b:
            margin = 4 * (x @ plane[:-1] + plane[-1])
            belief[:, names.index(a)] -= np.logaddexp(0, margin)
            belief[:, names.index(b)] -= np.logaddexp(0, -margin)
    belief = np.exp(belief - belief.max(1, keepdims=True))
    return names, belief / belief.sum(1, keepdims=True)


def classify(x: np.ndarray, planes: dict[tuple, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Language and score (0 to 1) of each feature row: family first, then the language within it."""
    languages = {k[1:]: v for k, v in planes.items() if k[0] == "language"}
    families = {k[1:]: v for k, v in planes.items() if k[0] == "family"}
    own = {FAMILY_OF.get(a, a) for a, _ in languages}
    names, belief = _vote(x, families) if families else (sorted(own), np.ones((len(x), 1)))
    best = belief.argmax(1)
    found, score = np.full(len(x), UNKNOWN, object), belief.max(1)
    for i, family in enumerate(names):
        rows = np.flatnonzero(best == i)
        inner = {k: v for k, v in languages.items() if FAMILY_OF.get(k[0], k[0]) == family}
        if len(rows) and inner:
            codes, part = _vote(x[rows], inner)
            found[rows] = np.array(codes, object)[part.argmax(1)]
            score[rows] *= part.max(1)
    return found, score


def has_letters(text: str) -> Column:
    """Whether the texts of a column can have a language at all; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def language_of(text: Column, planes: dict[tuple, np.ndarray]) -> Column:
    """The language of each text, judged row by row; null for null texts, and if nothing was learned."""
    if not planes:
        return F.lit(None).cast("string")

    def predict(texts: pa.Array) -> pa.Array:
        known = texts.is_valid().to_numpy(zero_copy_only=False)
        found, chosen = np.full(len(texts), None, object), texts.filter(pa.array(known))
        parts = [classify(text_features(chosen.slice(at, 128)), planes)[0] for at in range(0, len(chosen), 128)]
        if parts:
            found[known] = np.concatenate(parts)
        return pa.array(found, pa.string())

    return F.arrow_udf(predict, "string")(text)


def identify(docs: DataFrame, planes: dict[tuple, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; only ``text`` is looked at, and all of it.

    Null texts, texts without a letter, and all texts if nothing was learned, are ``und`` with score 0.
    """
    def predict(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 128):
                batch = whole.slice(at, 128)
                known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool) & bool(planes)
                found, score = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
                if known.any():
                    found[known], score[known] = classify(text_features(batch.column(1).filter(pa.array(known))), planes)
                yield pa.record_batch([batch.column(0), pa.array(found, pa.string()), pa.array(score)],
                                      names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), has_letters("text").alias("letters")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, tables_dir)
    planes = train(docs.filter(~held_out(5, 0)))
    return identify(docs, planes).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
