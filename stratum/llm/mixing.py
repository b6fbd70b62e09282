"""Choose how often each document is used so that the corpus meets target shares of its domains.

A classifier learned from a labelled table gives every document a probability for each domain.  A
document's rate is the number of times it is expected to appear.  Rates are fitted by projected gradient
descent on the least-squares distance between expected domain word totals and their targets: all documents
start at 1 and move only as far as the totals need.  Each step is one distributed sum; a document's rate
follows from its probabilities and the short list of past steps, so no state is carried between steps.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.shared import documents, store
from stratum.sources.tables import read_table

SAMPLE_DOCUMENTS = 10_000
FEATURES = 1 << 15
PENALTY = 0.003
STEPS, TOLERANCE = 20, 1e-4
# Target share of words per domain of training text.
TARGETS = {"clean": 0.94, "low_quality": 0.05, "toxic": 0.01}


def _tokens(text: Column | str) -> Column:
    """Words and runs of punctuation in lower case."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"), F.lit(0))


def _evidence(tokens: Column | str) -> Column:
    """Distinct tokens, and one that says how much of the text is repetition."""
    distinct = F.array_distinct(tokens)
    return F.array_append(distinct, F.concat(F.lit("distinct tenths "), F.floor(10 * F.size(distinct) / (F.size(tokens) + 1)).cast("string")))


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str],
                      sample: int = SAMPLE_DOCUMENTS, seed: int = 0) -> DataFrame:
    """(doc_id, n_words, p): the probability of each of ``domains``, in their order, for every row.

    ``labelled`` (doc_id, domain) names the domain of some documents; about ``sample`` of them, drawn by a
    seeded hash, train a multinomial logistic regression on hashed tokens.  If no document is labelled, all
    domains are equally likely.
    """
    def evidence(rows: DataFrame, *more: str) -> DataFrame:
        return rows.select("doc_id", *more, _tokens("text").alias("tokens")).select(
            "doc_id", *more, F.size("tokens").alias("n_words"), _evidence("tokens").alias("evidence"))

    texts = evidence(docs)
    labels = labelled.filter(F.col("domain").isin(domains)).select(
        F.col("doc_id").alias("_id"), (F.array_position(F.lit(domains), F.col("domain")) - 1).cast("double").alias("label"))
    count = labels.count()
    if not count:
        return texts.select("doc_id", "n_words",
                            F.array(*[F.lit(1 / len(domains))] * len(domains)).alias("p"))
    drawn = labels.filter(F.pmod(F.xxhash64(F.lit(seed), "_id"), F.lit(1_000_003)) < 1_000_003 * min(1.0, sample / count))
    # The texts of the sample are stored before they are cut into tokens: only they need to be.
    sampled = store(docs.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("_id")), "labelled-texts")
    training = store(evidence(sampled, "label").select("evidence", "label"), "labelled-sample")
    model = Pipeline(stages=[
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="evidence", outputCol="features"),
        # The L1 penalty keeps the few tokens that tell domains apart.
        LogisticRegression(maxIter=40, regParam=PENALTY, elasticNetParam=1.0, family="multinomial")]).fit(training)
    p = vector_to_array("probability")
    missing = F.array_repeat(F.lit(0.0), F.greatest(F.lit(len(domains)) - F.size(p), F.lit(0)))
    return model.transform(texts).select("doc_id", "n_words", F.concat(p, missing).alias("p"))


def _rate(steps: list[list[float]], highest: float | None) -> Column:
    """A document's rate after ``steps``, each a change per domain."""
    if not steps:
        return F.lit(1.0)

    def move(rate: Column, change: Column) -> Column:
        moved = rate - F.aggregate(F.zip_with("p", change, lambda p, c: p * c), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(0.0), moved if highest is None else F.least(moved, F.lit(highest)))

    return F.aggregate(F.lit(steps), F.lit(1.0), move)


def fit_rates(posteriors: DataFrame, targets: list[float], highest: float | None = None) -> Column:
    """The rate of each row of ``posteriors`` (n_words, p), as a column over it.

    The expected words of domain d are the sum of ``rate * n_words * p[d]``.  They are to be
    ``targets[d]`` of all words.  With a ``highest`` rate the corpus is as large as the domain with the largest
    target allows, which is then used in full; a scarce domain may stay below its target.
    """
    domains = range(len(targets))

    def state(steps: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        """Expected words per domain, and how the domains overlap in the documents that are in use."""
        rated = posteriors.select("n_words", "p", _rate(steps, highest).alias("rate"))
        used = F.when(F.col("rate") > 0, F.col("n_words")).otherwise(0)
        row = rated.select([F.sum(F.col("rate") * F.col("n_words") * F.col("p")[d]) for d in domains]
                           + [F.sum(used * F.col("p")[d] * F.col("p")[e]) for d in domains for e in domains]).first()
        sums = np.array([x or 0.0 for x in row])
        return sums[:len(targets)], sums[len(targets):].reshape(len(targets), -1)

    steps: list[list[float]] = []
    now, overlap = state(steps)
    main = targets.index(max(targets))
    size = now.sum() if highest is None else highest * now[main] / targets[main]
    for _ in range(STEPS):
        gap = now - size * np.array(targets)
        if (abs(gap) <= TOLERANCE * size).all():
            break
        # Scaled by the overlap, a step meets the targets at once unless it takes rates to a bound.
        steps.append([float(x) for x in np.linalg.pinv(overlap) @ gap])
        before, (now, overlap) = now, state(steps)
        if (abs(now - before) <= TOLERANCE / 10 * size).all():
            break
    return _rate(steps, highest)


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
                   highest: float | None = None, seed: int = 0) -> DataFrame:
    """(doc_id, n_words, p, rate, copies) for every document.

    ``copies`` rounds the rate up or down by a seeded draw, so that its expectation is the rate.  Null and
    empty texts have no words and only follow their probabilities.  Targets are scaled to sum to 1.
    """
    total = sum(targets.values())
    posteriors = store(domain_posteriors(docs, labelled, list(targets), seed=seed), "domain-posteriors")
    rate = fit_rates(posteriors, [t / total for t in targets.values()], highest)
    draw = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(1_000_003)) / 1_000_003
    rated = posteriors.withColumn("rate", rate)
    return rated.withColumn("copies", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality and toxicity marks; rows without marks have no domain."""
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality")
              .when((F.col("quality") == 1) & (F.col("toxic") == 0), "clean"))
    return labels.select("doc_id", domain.alias("domain")).filter("domain IS NOT NULL")


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document for a corpus of 94 % clean, 5 % low-quality and 1 % toxic words."""
    return mix_to_targets(documents(spark, tables_dir), label_domains(read_table(spark, tables_dir, "labels")), TARGETS)
