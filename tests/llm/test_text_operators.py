"""The text operators on small rows made up for the tests, compared with plain versions or exact round trips."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from stratum.llm import (
    language,
    language_model,
    line_templates,
    mixing,
    near_copies,
    neighbours,
    packed_ints,
    phrase_index,
    quality,
    sharding,
    token_files,
)
from stratum.llm.shared import connected_components, distinct_texts, draw_texts, shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, items string"
ODD = [None, "", " ", "\n\n", "one", "ÀÉ ß", "*** 12 ***", "word " * 3000, "a\nb\nA b\tc"]


def frame(spark, texts, **columns):
    """Documents with ids from 0 and extra columns whose names clash with results."""
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], f"s{i % 3}" if i % 5 else None, -1, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentences(count, words=40, seed=0, alphabet="abcdefgh"):
    """Random words, made up for the test."""
    r = random.Random(seed)
    return [" ".join("".join(r.choices(alphabet, k=r.randint(2, 6))) for _ in range(words)) for _ in range(count)]


def linked(texts, size, percent=80):
    """Smallest linked index of each text, by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    return root


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(1)
    base = sentences(1, 60)[0].split()
    texts = [*ODD, "one", "ONE"] + sentences(20)
    for _ in range(150):  # a large group with many near misses
        copy = list(base)
        for i in r.sample(range(60), r.randint(0, 6)):
            copy[i] = f"new{r.randint(0, 9999)}"
        texts.append(" ".join(copy))
    got = near_copies.near_copy_groups(frame(spark, texts), shingle_words=2).collect()
    assert {x.doc_id: x.component_id for x in got} == dict(enumerate(linked(texts, 2)))
    assert all(x.kept == (x.doc_id == x.component_id) for x in got)
    kept = near_copies.drop_near_copies(frame(spark, texts), shingle_words=2)
    assert kept.columns == frame(spark, [""]).columns
    assert {x.doc_id for x in kept.collect()} == set(linked(texts, 2))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (100, 101)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_phrases_equal_a_search_of_every_window(spark):
    texts = [*ODD, *sentences(8)]
    items = [texts[-1][30:150], "ONE", None, "", texts[-2], "nothing like it here at all", texts[-2]]
    texts.append(f"before {texts[-2].upper()} after")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    windows = defaultdict(set)
    for i, t in enumerate(items):
        w = words(t)
        for k in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(i))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for row in phrase_index.match_phrases(frame(spark, texts).drop("n_words", "items"), bench).collect():
        w, hit, found = words(texts[row.doc_id]), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(found))


def test_a_phrase_with_an_extra_word_is_a_near_match(spark):
    docs = frame(spark, ["the quick brown very fox jumps", "fox brown"]).drop("n_words", "items")
    bench = spark.createDataFrame([(7, "quick brown fox")], "item_id long, text string")
    found = {r.doc_id: (r["items"], r.near_items) for r in phrase_index.match_phrases(docs, bench, slop=1).collect()}
    assert found == {0: ([], ["7"]), 1: ([], [])}


def test_recurring_lines_stay_in_the_first_document_only(spark):
    passage = sentences(1, 50)[0]
    changed = passage.replace(passage.split()[20], "other")
    order = "your order {} of today has been shipped to you"
    texts = [f"first\n{passage}", f"{passage}\nsecond", f"third\n\n{changed}", order.format(17), f"x\n{order.format('A-9')}",
             f"{sentences(1, 50, 5)[0]}\n" * 2, *ODD]
    rows = {r.doc_id: r for r in line_templates.drop_recurring_lines(frame(spark, texts)).collect()}
    assert [rows[i].text for i in range(5)] == [texts[0], "second", "third\n", texts[3], "x"]
    assert all(rows[i].text == texts[i] for i in range(5, len(texts)))


def left_over(spark, *texts):
    return [r.text for r in line_templates.drop_recurring_lines(frame(spark, texts)).orderBy("doc_id").collect()]


def test_lines_meet_whatever_fields_differ(spark):
    short, long = (sentences(1, n, n)[0].split() for n in (12, 54))
    inserted = [*long[:20], "extra", *long[20:]]
    fields = [*short[:3], "one", *short[4:8], "two", *short[9:]]
    changed = ["one", "two", "three", *long[3:]]
    copies = [" ".join(x) for x in (fields, inserted, changed, ["new", "start", *short[2:]], [*short[:5], "extra", *short[5:]])]
    assert left_over(spark, " ".join(short) + "\n" + " ".join(long), *copies)[1:] == [""] * 5


def test_rows_of_different_figures_stay(spark):
    rows = [" ".join(str(100 * i + j) for j in range(12)) for i in range(3)]
    near = rows[0].replace(" 5 ", " 77 ")
    assert left_over(spark, *rows, near, rows[0]) == [*rows, near, ""]


def test_long_passages_of_few_tokens_or_short_lines_are_found(spark):
    unspaced = "".join(chr(0x4E00 + 37 * i % 5000) for i in range(60))  # made-up text in a script without spaces
    words = sentences(1, 30)[0].split()
    broken = "\n".join(" ".join(words[i:i + 3]) for i in range(0, 30, 3))
    rule = "-" * 80
    texts = [f"{unspaced}\n{rule}\n{broken}", f"a\n{unspaced}", f"b\n{broken}", f"c d\n{rule}", "\n".join(broken.split("\n")[:2])]
    assert left_over(spark, *texts) == [texts[0], "a", "b", *texts[3:]]


def test_text_that_occurs_once_stays(spark):
    one, two = (sentences(1, 20, seed)[0] for seed in (61, 62))
    new = sentences(1, 10, 63)[0]
    mixed, longer = f"{one} {two}", f"{one} {new}"
    assert left_over(spark, one, two, mixed, longer, f"{one} a b") == [one, two, mixed, longer, ""]


@pytest.mark.parametrize(("new", "at", "removed", "expected"), [
    (0, 0, 0, True), (3, 5, 0, True), (3, 5, 3, True), (3, 0, 3, True), (3, 20, 0, True), (0, 5, 3, True),
    (4, 5, 0, False), (4, 20, 0, False), (0, 5, 4, False)])
def test_open_fields_hold_three_tokens_at_most(new, at, removed, expected):
    template = list(range(20))
    line = [*template[:at], *range(100, 100 + new), *template[at + removed:]]
    assert line_templates.follows(*(np.array(x, np.uint16).tobytes() for x in (line, template))) == expected


def test_recurring_lines_of_clashing_columns_and_long_texts(spark):
    line = sentences(1, 12)[0]
    long = "\n".join(sentences(20_000, 20, 5))
    docs = frame(spark, [line, f"{long}\n{line}"]).withColumn("n_lines", F.lit("x")).withColumn("n_dropped", F.lit(-1))
    found = line_templates.drop_recurring_lines(docs)
    assert found.columns == docs.columns
    rows = {r.doc_id: r for r in found.collect()}
    assert (rows[0].n_dropped, rows[1].n_dropped, rows[1].n_lines, rows[1].text) == (0, 1, 20_001, long)


@pytest.mark.parametrize("count", [0, 1, 127, 128, 129, 5000])
def test_packed_integers_round_trip(count):
    r = np.random.default_rng(count)
    values = r.integers(0, 50_000, count, dtype=np.uint32)
    values[::31] = 2**32 - 1
    packed = packed_ints.pack(values)
    assert (packed_ints.unpack(packed) == values).all()
    assert (packed_ints.unpack(packed, count // 3, count // 2) == values[count // 3:count // 2]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "It's DONE, isn't it?! <|endoftext|> x", *sentences(5)]
    folder = shared_folder(spark, "token-test")
    token_files.write_token_files(frame(spark, texts), folder, path)
    rows, start = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}, 0
    for i, text in enumerate(texts):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        check = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32, rows[i].ids) == (start, len(ids), check, ids)
        start += len(ids)


def test_languages_are_told_apart_and_odd_texts_are_unknown(spark):
    parts = {"en": "abcdef", "de": "defghi", "fr": "mnopqr", "es": "pqrstu"}
    texts = [t for i, a in enumerate(parts.values()) for t in sentences(30, 20, i, a)]
    langs = [code for code in parts for _ in range(30)]
    planes = language.train(frame(spark, texts, lang=langs).filter("doc_id % 3 > 0"))
    found = {r.doc_id: r for r in language.identify(frame(spark, texts, lang=langs), planes).collect()}
    assert np.mean([found[i].lang_pred == c for i, c in enumerate(langs) if i % 3 == 0]) > 0.9
    odd = language.identify(frame(spark, [None, "", "123 ***"]), planes).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_copies_of_a_text_are_drawn_once(spark):
    texts = sentences(30, 5)
    rows = spark.createDataFrame([(t, "en") for t in texts + texts[:1] * 500], "text string, lang string")
    assert distinct_texts(rows, "lang") == {"en": 30}
    assert sorted(r.text for r in draw_texts(rows, "lang", F.lit(1.0), 0).collect()) == sorted(texts)


def test_attention_finds_the_bad_passage(spark):
    good = sentences(120, 200)
    texts = [t if i % 2 else t[:500] + " $#%& " * 40 + t[500:] for i, t in enumerate(good)]
    rows = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts[:80])], "text string, label int")
    model = quality.train(rows)
    score = {r.doc_id: r.score for r in quality.score_quality(frame(spark, texts + ODD), model).collect()}
    assert np.mean([(score[i] > 0.5) == (i % 2 == 1) for i in range(80, 120)]) > 0.9
    assert len(score) == len(texts + ODD) and all(0 <= s <= 1 for s in score.values())
    assert quality.train(rows.filter("label = 1")) is None


def test_expected_words_meet_the_targets(spark):
    rows = [(i, 10 + i % 7, [0.9, 0.1] if i % 4 else [0.2, 0.8]) for i in range(200)]
    posteriors = spark.createDataFrame(rows, "doc_id long, n_words int, p array<double>")
    rated = posteriors.withColumn("rate", mixing.fit_rates(posteriors, [0.5, 0.5])).collect()
    totals = sum(r.rate * r.n_words * np.array(r.p) for r in rated)
    assert np.allclose(totals, sum(r.n_words for r in rated) / 2, rtol=1e-3)
    assert min(r.rate for r in rated) >= 0


def test_shards_hold_equal_shares_of_every_source(spark):
    rows = sharding.interleave_sources(frame(spark, ["x"] * 203), shards=8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 8 and {len(s) for s in slots.values()} == {25, 26}
    for source in {r.source for r in rows}:
        counts = [sum(r.source == source for r in rows if r.shard == s) for s in range(8)]
        assert max(counts) - min(counts) <= 2


def test_neighbours_of_clustered_vectors(spark):
    r = np.random.default_rng(0)
    v = r.normal(size=(3000, 16)).astype(np.float32)
    v[100:400] = v[100]  # one vector many times: ties go to smaller ids
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(v)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] + [1.0] * 15), (5003, [float("nan")] * 16), (5004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for row in neighbours.nearest(table, table.filter("vec_id % 100 = 0"), 5).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
    unit = v.astype(np.float64) / np.linalg.norm(v.astype(np.float64), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 100):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(3000), -score))[:5]) & set(found[q]))
    assert len(found) == 30 and hits / 150 >= 0.9
    assert found[200] == [100, 101, 102, 103, 104]


def test_queries_are_not_copied_for_each_shard(spark):
    rows = [(i, [float(i % 7), 1.0 + i]) for i in range(50)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    plan = neighbours.nearest(table, table.filter("vec_id % 10 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, [])
    plain = docs.drop("n_words", "items")
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, domain string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        near_copies.near_copy_groups(docs), phrase_index.match_phrases(plain, bench), line_templates.drop_recurring_lines(docs),
        sharding.interleave_sources(docs, 8), language.identify(docs, language.train(docs)), quality.score_quality(docs, None),
        mixing.mix_to_targets(docs, labels, mixing.TARGETS), neighbours.nearest(vectors, vectors),
        token_files.token_index(spark, docs),
        language_model.score_texts(docs, language_model.train(docs, shared_folder(spark, "empty-model")))]
    assert [r.count() for r in results] == [0] * len(results)
