"""Aligned tokens, compared with walking through both token lists; the texts are made up for the test."""

import hashlib
import os
from collections import Counter, defaultdict

from stratum.llm import alignment

SCHEMA = "doc_id long, text string, key int, copies string"
TEXTS = [None, "", " ", "a", "Hello, world! It's 2024.", "<|endoftext|> <s>", "naïve café 東京 😀", "tab\tand\nline", "x▁y",
         "  leading and trailing  ", "Hello, world! It's 2024.", "The cat sat. " * 40, "\x00\x01"]


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts):
    """Measures of every text by walking through both token lists, one byte offset after the other."""
    pair = alignment.TokenizerPair(*paths())
    rows, counts = [], Counter()
    for text in texts:
        a = pair.a.encode(f" {text or ''}", add_special_tokens=False).ids
        b = pair.b.encode(text or "")
        spelt = [b"".join(v[i] for i in ids) for v, ids in ((pair.bytes_a, a), (pair.bytes_b, b))]
        if not text or spelt != [f" {text}".encode()] * 2:
            rows.append((0, 0, [], ""))
            continue
        groups, links, left, right, size_a, size_b = [], [], [], [], 0, 0
        rest_a, rest_b = list(a), list(b)
        while rest_a or rest_b:
            if size_a <= size_b:
                left.append(rest_a.pop(0))
                size_a += len(pair.bytes_a[left[-1]])
            else:
                right.append(rest_b.pop(0))
                size_b += len(pair.bytes_b[right[-1]])
            if size_a == size_b:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                links.append((left[-1], right[-1]))
                left, right = [], []
        counts.update(links)
        rows.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {i: (n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for i, (n_a, n_b, links, digest) in enumerate(rows)}


def test_measures_equal_a_walk_through_both_token_lists(spark):
    texts = TEXTS + ["copied text"] * 50
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = alignment.align_tokenizers(docs, *paths()).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain(texts)


def test_no_documents_and_no_ids(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *paths()).count() == 0
    rows = alignment.align_tokenizers(spark.createDataFrame([(None, "a b", 1, "")] * 2, SCHEMA), *paths()).collect()
    assert [(r.doc_id, r.n_links, r.count_sum) for r in rows] == [(None, 2, 4)] * 2


def test_one_very_long_text_and_one_very_long_word(spark):
    texts = ["It's a text, (really)\nwith  12 breaks. " * 2_000, "nospace" * 2_000, "word " * 1_000_000]
    docs = spark.createDataFrame([(i, t, 1, "") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *paths()).collect()}
    assert found[2][:4] == (1_000_001, 1_000_001, 1_000_001, 1_000_001)
    expected = plain(texts[:2])
    assert [found[i][:4] + found[i][6:] for i in range(2)] == [expected[i][:4] + expected[i][6:] for i in range(2)]


def test_the_table_of_known_words_may_start_anew(monkeypatch):
    pair = alignment.TokenizerPair(*paths())
    texts = [t or "" for t in TEXTS]
    expected = pair.align(texts)
    monkeypatch.setattr(alignment, "KNOWN_WORDS", 3)
    assert [pair.align([t])[0] for t in texts] == expected
