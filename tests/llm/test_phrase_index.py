"""Near matches of test-set phrases, compared with trying every change of one word; texts are made up for the test."""

import random

import pytest
from stratum.llm import phrase_index


def one_word_off(phrase, text):
    """Whether ``phrase`` is in ``text`` with one word added or, if it is long, missing or replaced."""
    n = len(phrase)
    for x in range(-1, len(text)):
        for size in (n - 1, n, n + 1):
            part = [text[k] if 0 <= k < len(text) else None for k in range(x, x + size)]
            for i in range(n):
                rest = {n - 1: phrase[:i] + phrase[i + 1:], n: None, n + 1: phrase}[size]
                if (size == n and (part == phrase or n >= 10 and part[:i] + part[i + 1:] == phrase[:i] + phrase[i + 1:])
                        or size == n - 1 and n >= 10 and part == rest
                        or size == n + 1 and i > 0 and part[:i] + part[i + 1:] == rest):
                    return True
    return False


def test_near_matches_equal_a_search_for_every_change(spark):
    r = random.Random(4)
    items = [[f"w{r.randrange(30)}" for _ in range(n)] for n in (1, 2, 3, 4, 5, 9, 10, 12)] + [["0"] * 10]
    texts = [["we", "paid", "0", "dollars"], ["0"] * 9, ["0"] * 5 + ["x"] + ["0"] * 5, []]
    for item in items * 12:
        copy = list(item)
        for _ in range(r.randint(0, 2)):
            i, change = r.randrange(len(copy) + 1), r.choice(["add", "drop", "other"])
            copy[i:i + (change != "add")] = [] if change == "drop" else [f"n{r.randrange(9)}"]
        texts.append([f"w{r.randrange(30)}" for _ in range(r.randint(0, 2))] + copy + [f"w{r.randrange(30)}" for _ in range(r.randint(0, 2))])
    docs = spark.createDataFrame([(i, " ".join(t), -1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_hit int, items string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    expected = {}
    for d, text in enumerate(texts):
        phrases = [(str(i), item[k:k + 10]) for i, item in enumerate(items) for k in range(max(len(item) - 9, 1))]
        expected[d] = sorted({i for i, phrase in phrases if one_word_off(phrase, text)})
    found = phrase_index.match_phrases(docs, bench, slop=1)
    assert found.columns == ["doc_id", "text", "n_words", "n_hit", "items", "near_items"]
    assert {x.doc_id: x.near_items for x in found.collect()} == expected
    with pytest.raises(ValueError):
        phrase_index.match_phrases(docs, bench, slop=2)
