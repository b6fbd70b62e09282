"""The language model against a plain one that counts in dictionaries."""

import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from stratum.llm import language_model
from stratum.llm.shared import shared_folder

TEXTS = ["a b a c", "b a", "a b b", None, "", "a  B\ta c", "the cat sat on the mat", "the cat sat on a chair",
         "the dog sat on the mat and the cat sat on the dog", "a b a c a b a c", "x", "the the the the"]
OTHERS = [*TEXTS, "the cat on the chair", "never seen", "a never b", "sat on the cat sat"]


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    return language_model.train(docs, shared_folder(spark, "model-test"))


def plain_tokens(text):
    return ["<", "<", *(text or "").lower().split(), ">"]


def plain_model():
    """p(w after u, v) by the textbook: raw counts of triples, numbers of preceding words below them."""
    triples = Counter(t for text in TEXTS for t in zip(*(plain_tokens(text)[i:] for i in range(3))))
    pairs = Counter((v, w) for _, v, w in triples)
    words = Counter(w for _, w in pairs)

    def cuts(counter):
        return language_model.discounts([sum(c == i for c in counter.values()) for i in (1, 2, 3, 4)])

    def lower(counter, shorter):
        cut, after = cuts(counter), defaultdict(list)
        for key, count in counter.items():
            after[key[:-1]].append(count)

        def chance(*key):
            counts = after.get(key[:-1])
            if not counts:
                return shorter(*key[1:])
            left = sum(cut[min(c, 3)] for c in counts)
            found = counter.get(key, 0)
            return (max(found - cut[min(found, 3)], 0) + left * shorter(*key[1:])) / sum(counts)
        return chance

    cut = cuts(words)
    taken = sum(cut[min(c, 3)] for c in words.values())
    alone = lambda w: (max(words[w] - cut[min(words[w], 3)], 0) + taken / (len(words) + 1)) / sum(words.values())
    return lower(triples, lower(pairs, alone))


def test_scores_equal_a_plain_model(model):
    chance = plain_model()
    expected = [sum(np.log10(chance(*t)) for t in zip(*(plain_tokens(text)[i:] for i in range(3)))) for text in OTHERS]
    assert model.score(pa.array(OTHERS))["score"] == pytest.approx(expected, rel=1e-9)


def test_counts_of_tokens(model):
    tokens = [w for text in TEXTS for w in plain_tokens(text)[2:]]
    assert (model.tokens, model.texts, model.distinct) == (len(tokens), len(TEXTS), len(set(tokens)))
    found = model.score(pa.array(["a never", None]))
    assert found["n_tokens"].tolist() == [3, 1] and found["n_known"].tolist() == [2, 1]
    assert found["base_score"][1] == pytest.approx(np.log10((len(TEXTS) + 0.5) / (len(tokens) + 0.5 * (len(set(tokens)) + 1))))


def test_chances_after_any_context_sum_to_one(model):
    every = " ".join(sorted({w for t in TEXTS for w in (t or "").lower().split()})) + " never"
    words = language_model.word_triples(pa.array([every]))[2]  # each word once, an unseen one, and the end
    start, a, b, unseen = np.uint64(language_model.START), words[0], words[1], words[-2]
    for u, v in ((start, start), (start, a), (a, b), (b, a), (unseen, a), (a, unseen)):
        chances, _ = model.chances(np.full(len(words), u), np.full(len(words), v), words)
        assert chances.sum() == pytest.approx(1)


def test_a_text_of_many_megabytes_is_counted_whole(spark):
    docs = spark.createDataFrame([(1, "one two three " * 400_000), (2, "one two")], "doc_id long, text string")
    model = language_model.train(docs, shared_folder(spark, "long-text-test"))
    assert model.tokens == 1_200_004
    rows = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    assert rows[1].n_tokens == rows[1].n_known == 1_200_001 and rows[1].perplexity < 1.01


@pytest.mark.parametrize("frequent", [[], [9], [7, 2**47, 5, 1]])
def test_word_codes_return_the_ids(frequent):
    codes = language_model.WordCodes(np.array(frequent, np.uint64))
    for ids in ([], [1], [7, 7, 2**47, 2**48 - 1, 5, 0, 9, 1]):
        assert codes.unpack(codes.pack(np.array(ids, np.uint64))).tolist() == ids


def test_a_full_bucket_is_summed_in_little_memory(tmp_path):
    numbers = np.random.default_rng(1).integers(0, 100_000, language_model.BUCKET_BYTES // 6)
    texts = [" ".join(map(str, part)) for part in np.array_split(numbers, 1000)]
    codes = language_model.WordCodes(np.array([], np.uint64))
    batches = iter([pa.record_batch([pa.array(texts)], names=["text"])])
    group = pd.concat([b.to_pandas() for b in language_model._count_triples(batches, codes, 1)])
    tracemalloc.start()
    try:
        language_model._sum_triples(group, codes, str(tmp_path), 1)
        assert tracemalloc.get_traced_memory()[1] < 300_000_000
    finally:
        tracemalloc.stop()
