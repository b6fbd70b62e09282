"""Find test-set passages in training texts with a distributed positional inverted index.

Words are runs of digits, lower-case letters and non-ASCII characters after A-Z are lower-cased.
A test item is cut into phrases of ten consecutive words (a shorter item is one phrase).  The terms of the index are
pairs of neighbouring words, which are much rarer than words.  It holds postings (term, doc_id, position) of the pairs
that occur in a phrase.  Of each phrase the three rarest pairs that share no word are looked up, and their lists, shifted
by the pair's offset in the phrase, are intersected; the few starts left are compared with the document word by word.
A word that is added, left out or changed breaks at most one of the three pairs and moves the others by one word, so
near matches are found by two of them.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.shared import ascii_lower, documents, store
from stratum.sources.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE_WORDS = 10
RAREST = 3  # pairs of a phrase that are looked up
BROADCAST_ROWS = 2_000_000  # of 50 bytes at most


def text_words(text: Column | str) -> Column:
    """The words of a text in order; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def item_phrases(items: DataFrame, size: int, min_words: int = 1) -> DataFrame:
    """(phrase, items): each distinct run of ``size`` words with the ids of the items that hold it."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"),
                         text_words(F.col("text")).alias("w")).filter(F.size("w") >= min_words)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (words.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("w", s, size))).alias("phrase"))
            .filter(F.size("phrase") > 0)
            .groupBy("phrase").agg(F.collect_set("item_id").alias("items")))


def _pair(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def phrase_terms(phrases: DataFrame, slop: int) -> DataFrame:
    """(id, term, offset, breakable): pairs of each phrase of which one word's change breaks ``breakable`` at most.

    A phrase of one word has that word, and so have, with ``slop``, the words of a phrase of two.
    """
    size, single = F.size("phrase"), F.size("phrase") <= 1 + slop
    step = F.when(single | (size == 3), 1).otherwise(2)
    offsets = F.explode(F.sequence(F.lit(1), F.when(single, size).otherwise(size - 1), step))
    word = F.element_at("phrase", F.col("_at"))
    term = F.when(single, F.xxhash64(word)).otherwise(_pair(word, F.get("phrase", F.col("_at"))))
    return phrases.withColumn("_at", offsets).select(
        "id", term.alias("term"), (F.col("_at") - 1).alias("offset"), F.when(single, 0).otherwise(slop).alias("breakable"))


def _small(df: DataFrame) -> DataFrame:
    """``df`` for a broadcast if it has few rows, or as it is."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def postings(docs: DataFrame, terms: DataFrame, single_words: bool) -> DataFrame:
    """(doc_id, position, term) of every occurrence of ``terms`` in the documents, read in one pass.

    Single words are looked up only if asked for, as they make up most of an index.
    """
    words = text_words(F.col("text"))
    rest = F.greatest(F.size("_w") - 1, F.lit(0))
    found = F.zip_with(F.slice("_w", F.lit(1), rest), F.slice("_w", F.lit(2), rest), _pair)
    split = docs.select("doc_id", words.alias("_w"))
    listed = split.select("doc_id", F.posexplode(found).alias("position", "term"))
    if single_words:
        listed = listed.unionAll(split.select("doc_id", F.posexplode(F.transform("_w", lambda w: F.xxhash64(w)))))
    return listed.join(terms, "term", "left_semi").select("doc_id", "position", "term")


def phrase_starts(docs: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    """(doc_id, id, start): where the rarest pairs of a phrase stand as the phrase has them.

    With ``slop`` one of them may be missing, and they may stand a word further apart.
    """
    terms = store(phrase_terms(phrases, slop), "phrase-terms")
    single = not phrases.filter(F.size("phrase") <= 1 + slop).isEmpty()
    index = store(postings(docs.select("doc_id", "text"), _small(terms.select("term").distinct()), single), "postings")
    counts = index.groupBy("term").count()
    chosen = (terms.join(counts, "term", "left").groupBy("id", "breakable")
              .agg(F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term"))),
                           1, RAREST).alias("t")))
    keys = store(chosen.select("id", (F.size("t") - F.col("breakable")).alias("needed"), F.posexplode("t").alias("seed", "t"))
                 .select("id", "needed", "seed", "t.term", "t.offset"), "phrase-keys")
    start = F.col("position") - F.col("offset")
    places = F.sequence(start, start + slop)
    return (index.join(_small(keys), "term").select("doc_id", "id", "needed", "seed", F.explode(places).alias("start"))
            .groupBy("doc_id", "id", "needed", "start").agg(F.bit_or(F.expr("shiftleft(1, seed)")).alias("seeds"))
            .filter(F.bit_count("seeds") >= F.col("needed")).select("doc_id", "id", "start"))


def _one_word_off(phrase: Column, words: Column, start: Column) -> Column:
    """Whether ``phrase`` stands in ``words`` from ``start`` (counted from 0), but for one word.

    What comes before and after that word must follow in order: a word may be added before it or, in a phrase of ten
    words or more, another may be in its place or it may be missing.  ``words`` has one more entry at each end that
    equals no word.
    """
    size = F.size(phrase)

    def part(of: Column, at: Column, count: Column) -> Column:
        return F.slice(of, at + 1, count)

    def at(i: Column) -> Column:
        first, after = start + 1, size - i - 1
        before = part(phrase, F.lit(0), i) == part(words, first, i)
        rest = part(phrase, i + 1, after)
        other = (rest == part(words, first + i + 1, after)) | (rest == part(words, first + i, after))
        added = (i > 0) & (part(phrase, i, after + 1) == part(words, first + i + 1, after + 1))
        return before & (added | ((size >= PHRASE_WORDS) & other))

    return (start >= -1) & F.exists(F.sequence(F.lit(0), size - 1), at)


def match_phrases(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS, slop: int = 0,
                  min_words: int = 1) -> DataFrame:
    """Add to every document what it shares with the test items.

    ``n_words``; ``n_hit``, the words inside any exact occurrence of a phrase; ``items``, the sorted
    ids of the items with exact phrases; ``near_items``, those of items of which a phrase occurs.  With ``slop`` 1 a
    phrase of ten words or more also occurs for ``near_items`` where one word is added, left out or changed; without,
    it equals ``items``.  Items with fewer than ``min_words`` words are not searched.  All input columns stay, but for
    those of the same names as the results, which are replaced.  Null and empty texts have no words and no hits;
    documents without an id are kept and never matched; repeated rows of an id need equal texts.
    """
    if slop not in (0, 1):
        raise ValueError("a near match is at most one word off")
    docs = docs.drop("n_words", "n_hit", "items", "near_items")
    phrases = store(item_phrases(items, size, min_words).withColumn("id", F.xxhash64("phrase")), "phrases")
    found = (phrase_starts(docs, phrases, slop).join(phrases, "id")
             .groupBy(F.col("doc_id").alias("_found_id")).agg(F.collect_set(F.struct("start", "phrase", "items")).alias("_found")))
    joined = docs.join(found, docs["doc_id"] == F.col("_found_id"), "left")
    # Words are split again only where the count or a comparison needs them.
    compared = joined.withColumn("_words", text_words(docs["text"]))

    def holds(c: Column) -> Column:
        # A start before the text begins can only be a near match.
        return (c["start"] >= 0) & (F.slice("_words", F.greatest(c["start"], F.lit(0)) + 1, F.size(c["phrase"])) == c["phrase"])

    def near(c: Column) -> Column:
        edged = F.concat(F.array(F.lit("")), F.col("_words"), F.array(F.lit("")))
        return holds(c) | _one_word_off(c["phrase"], edged, c["start"]) | _one_word_off(c["phrase"], edged, c["start"] - 1)

    def ids(matches: Column) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.transform(matches, lambda c: c["items"]))))

    none = F.array().cast("array<string>")
    exact = F.filter("_found", holds)
    spans = F.transform(exact, lambda c: F.sequence(c["start"], c["start"] + F.size(c["phrase"]) - 1))
    return compared.select(
        *[docs[c] for c in docs.columns],
        F.size("_words").cast("long").alias("n_words"),
        F.coalesce(F.size(F.array_distinct(F.flatten(spans))), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(ids(exact), none).alias("items"),
        F.coalesce(ids(F.filter("_found", near) if slop else exact), none).alias("near_items"))


def drop_matches(docs: DataFrame, items: DataFrame, slop: int = 1, min_words: int = 1) -> DataFrame:
    """``docs`` without the documents that hold a phrase of any item (see ``match_phrases``); all columns stay."""
    own = docs.withColumnsRenamed({c: f"_own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")})
    clean = match_phrases(own, items, slop=slop, min_words=min_words).filter("n_hit = 0 AND size(near_items) = 0")
    return clean.select(*[F.col(o).alias(c) for o, c in zip(own.columns, docs.columns, strict=True)])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten-word phrases of the benchmark, and how many of their words.

    ``near_items`` also names items of which a phrase occurs with a word added, left out or changed.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = match_phrases(docs, read_table(spark, tables_dir, "benchmark"), slop=1)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "near_items")
