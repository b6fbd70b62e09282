"""An interpolated Kneser-Ney model of three consecutive words, with modified discounts, to score texts.

Word triples are counted in Spark: tasks send packed, pre-summed counts, and each bucket of triples is summed
in one task.  Its pairs go on to be counted the same way, and then single words.  The model is a folder of sorted
hash arrays.  Scoring tasks map these files into memory, so workers on one machine share them and none has to hold
the model.

Words are known by 48-bit hashes.  The chance of w after u and v is

    max(c(u, v, w) - D, 0) / c(u, v)  +  share left by the discounts after u, v  *  p(w after v)

The chance of w after v is the same kind of estimate from the number of different words seen before v and w, and that
of w alone from the number of different words seen before it, mixed with a uniform chance for words never seen.
The discount D depends on whether a count is 1, 2 or more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.language import held_out
from stratum.llm.mapped_arrays import MappedArrays, map_arrays, write_arrays
from stratum.llm.shared import documents, shared_folder
from stratum.llm.words import mix, split_words

# Reserved word ids: before a text, after it, and entries that carry counts of counts of pairs and of triples.
START, END, PAIR_COUNTS, TRIPLE_COUNTS = 0, 1, 2, 3
BUCKET_BYTES = 6_000_000  # of training text; about a million triples, which one task sums in memory
TASK_WORDS = 1_000_000  # words counted at once before they are sent
DIRECTORY_BITS = 14
SAMPLE_BYTES = 20_000_000  # of text, to learn which words deserve short codes; results do not depend on it
SHORT_CODES = 65_535
# Of a word: words that follow it, those that do once, twice and more often, words before it, occurrences.
STATISTICS = ("total", "once", "twice", "more", "before", "count")
ZERO_IF_SEEN_ONCE = ("twice", "more")
SUMS = ("tokens", "texts", "distinct", "pairs", "preceded",
        *(f"{kind}_{i}" for kind in ("word", "pair", "triple") for i in (1, 2, 3, 4)))


def word_triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The word two places before, the one before, the word itself, and the number of tokens per text.

    Every text ends with a token of its own.
    """
    words = split_words(texts)
    ids = words.hashes() >> np.uint64(16)
    ids[ids <= TRIPLE_COUNTS] += np.uint64(TRIPLE_COUNTS + 1)
    v, w = np.insert(ids, words.first[:-1], START), np.insert(ids, words.first[1:], END)
    size = np.diff(words.first) + 1
    u = np.append(np.uint64(START), v[:-1])[:len(v)]
    u[np.cumsum(size) - size] = START
    return u, v, w, size


def _chain(*levels: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the first word, of the first two, and so on."""
    key = np.zeros(len(levels[0]), np.uint64)
    for level in levels:
        key = mix(key + level)
        yield key


def _bucket(word: np.ndarray, other: np.ndarray, buckets: int) -> np.ndarray:
    """Entries of a word go to an eighth of the buckets: few enough to share its id, and no hot word fills one."""
    spread = mix(other + np.uint64(7)) % np.uint64(max(8, buckets // 8))
    return (mix(mix(word) + spread) % np.uint64(buckets)).astype(np.int32)


def _word_bucket(words: np.ndarray, buckets: int) -> np.ndarray:
    return (words % np.uint64(buckets)).astype(np.int32)


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before it."""
    new = np.ones(len(sorted_columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in sorted_columns], axis=0)
    return new


def _pack(values: np.ndarray, width: int = 8) -> bytes:
    """Byte by byte of all values, so that the zeros of small numbers lie together and compress well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unpack(packed: bytes, width: int = 8) -> np.ndarray:
    columns = np.frombuffer(packed, np.uint8).reshape(width, -1)
    out = np.zeros((columns.shape[1], 8), np.uint8)
    out[:, :width] = columns.T
    return out.view("<u8").ravel()


class WordCodes:
    """Word ids for the way between tasks: two bytes, then compressed, for a frequent word, six for any other.

    ``frequent`` holds at most ``SHORT_CODES`` different ids, the most frequent first.
    """

    def __init__(self, frequent: np.ndarray):
        self.by_code = np.append(frequent, np.uint64(START)).astype(np.uint64)
        self.codes = np.argsort(self.by_code[:-1])
        self.ids = self.by_code[self.codes]

    def pack(self, ids: np.ndarray) -> bytes:
        other = len(self.ids)
        codes = np.full(len(ids), other)
        if other:
            at = np.minimum(np.searchsorted(self.ids, ids), other - 1)
            codes = np.where(self.ids[at] == ids, self.codes[at], other)
        short = pa.compress(_pack(codes, 2), "zstd", asbytes=True)
        return b"".join([np.array([len(ids), len(short)], "<i8").tobytes(), short, _pack(ids[codes == other], 6)])

    def unpack(self, packed: bytes) -> np.ndarray:
        count, size = np.frombuffer(packed, "<i8", 2).tolist()
        codes = _unpack(pa.decompress(packed[16:16 + size], 2 * count, "zstd", asbytes=True), 2).astype(np.int64)
        ids = self.by_code[codes]
        ids[codes == len(self.ids)] = _unpack(packed[16 + size:], 6)
        return ids


def _learn_codes(texts: DataFrame, size: int) -> WordCodes:
    """Short codes for the most frequent words of a sample of the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = np.unique(word_triples(batch.column(0))[2], return_counts=True)
            yield pa.record_batch([pa.array(ids.astype(np.int64)), pa.array(counts)], names=["id", "n"])

    found = (texts.sample(min(1.0, SAMPLE_BYTES / max(size, 1)), seed=1).mapInArrow(count, "id long, n long")
             .groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").limit(SHORT_CODES).toPandas())
    return WordCodes(found["id"].to_numpy(np.uint64))


def _schema(levels: int, values: int) -> str:
    names = ["levels", *(f"id_{i}" for i in range(levels)), *(f"value_{i}" for i in range(values))]
    return ", ".join(["bucket int", *(f"{name} binary" for name in names)])


def _deal(codes: WordCodes, bucket: np.ndarray, levels: list[np.ndarray], values: list[np.ndarray]) -> dict[str, list]:
    """One row per bucket with the sums of equal entries; ids that neighbours share are written once.

    ``levels`` says for each entry how many of its ids are written.
    """
    bits = np.uint64(64 // len(levels))
    order_key = np.zeros(len(bucket), np.uint64)
    for key in _chain(*levels):
        order_key = (order_key << bits % np.uint64(64)) | (key >> np.uint64(64) - bits)
    order = np.argsort(order_key)
    order = order[np.argsort(bucket[order], kind="stable")]
    bucket = bucket[order]
    for i in range(len(levels)):  # in place, so that the unordered ids need no memory any more
        levels[i] = levels[i][order]
    first = np.flatnonzero(_starts(bucket, *levels))
    values = [np.add.reduceat(v[order], first) for v in values]
    bucket, levels = bucket[first], [level[first] for level in levels]
    new = [_starts(bucket, *levels[:i + 1]) for i in range(len(levels))]
    written = np.sum(new, axis=0).astype(np.uint8)
    bounds = np.append(np.flatnonzero(_starts(bucket)), len(bucket))
    spans = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return {"bucket": [int(bucket[s.start]) for s in spans], "levels": [written[s].tobytes() for s in spans],
            **{f"id_{i}": [codes.pack(level[s][new[i][s]]) for s in spans] for i, level in enumerate(levels)},
            **{f"value_{i}": [_pack(v[s]) for s in spans] for i, v in enumerate(values)}}


def _dealt(codes: WordCodes, group: pd.DataFrame, levels: int, values: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The entries that ``_deal`` packed into the rows of one bucket."""
    written = np.frombuffer(b"".join(group["levels"]), np.uint8)
    return ([np.concatenate([codes.unpack(p) for p in group[f"id_{i}"]])[np.cumsum(written >= levels - i) - 1]
             for i in range(levels)],
            [np.concatenate([_unpack(p) for p in group[f"value_{i}"]]).astype(np.int64) for i in range(values)])


def _count_triples(batches: Iterator[pa.RecordBatch], codes: WordCodes, buckets: int) -> Iterator[pa.RecordBatch]:
    pending: list[tuple[np.ndarray, ...]] = []

    def rows() -> pa.RecordBatch:
        levels = [np.concatenate(level) for level in zip(*pending, strict=True)]
        pending.clear()
        packed = _deal(codes, _bucket(*levels[:2], buckets), levels, [np.ones(len(levels[0]), np.int64)])
        return pa.record_batch([pa.array(c, pa.int32() if name == "bucket" else pa.binary())
                                for name, c in packed.items()], names=list(packed))

    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            u, v, w, _ = word_triples(whole.column(0).slice(at, 512))
            pending.append((v, u, w))
            if sum(len(w) for _, _, w in pending) >= TASK_WORDS:
                yield rows()
    if pending:
        yield rows()


def _hash_table(name: str, keys: np.ndarray, **values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays that find ascending ``keys`` by their first 46 bits, and values in the smallest type that holds them."""
    directory = np.searchsorted(keys >> np.uint64(64 - DIRECTORY_BITS), np.arange((1 << DIRECTORY_BITS) + 1))
    arrays = {"directory": directory.astype(np.uint32), "hashes": (keys >> np.uint64(32 - DIRECTORY_BITS)).astype(np.uint32),
              **{k: v.astype(np.min_scalar_type(int(v.max(initial=0)))) for k, v in values.items()}}
    return {f"{name}.{k}": a for k, a in arrays.items()}


def _count_table(name: str, keys: np.ndarray, **values: np.ndarray) -> dict[str, np.ndarray]:
    """What was seen once needs no numbers, so it is a table of its own."""
    once = np.all([v == (k not in ZERO_IF_SEEN_ONCE) for k, v in values.items()], axis=0)
    return (_hash_table(f"{name}-once", keys[once])
            | _hash_table(f"{name}-more", keys[~once], **{k: v[~once] for k, v in values.items()}))


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _sum_triples(group: pd.DataFrame, codes: WordCodes, folder: str, buckets: int) -> pd.DataFrame:
    """Store one bucket's triples and what follows each of its pairs; return the pairs that end them.

    A pair carries the number of different words before it and its count.
    """
    (v, u, w), (counts,) = _dealt(codes, group, 3, 1)
    _, contexts, keys = _chain(v, u, w)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(_starts(keys))
    counts, order = np.add.reduceat(counts[order], first), order[first]
    arrays = _count_table("triples", keys[first], total=counts)
    v, w, contexts = v[order], w[order], contexts[order]
    order = np.argsort(contexts)
    contexts, after = contexts[order], counts[order]
    first = np.flatnonzero(_starts(contexts))
    total, once, twice, more = (np.add.reduceat(x.astype(np.int64), first) for x in (after, after == 1, after == 2, after > 2))
    # What follows a pair seen once needs no entry: the pair itself is known.
    often = total > 1
    arrays |= _hash_table("contexts-more", contexts[first][often], total=total[often], once=once[often],
                          twice=twice[often], more=more[often])
    write_arrays(f"{folder}/triples-{int(group['bucket'].iloc[0])}", arrays)
    v = np.append(v, np.full(4, TRIPLE_COUNTS, np.uint64))
    w = np.append(w, np.arange(4, dtype=np.uint64))
    before = np.append(np.ones(len(counts), np.int64), np.zeros(4, np.int64))
    return pd.DataFrame(_deal(codes, _bucket(v, w, buckets), [v, w], [before, np.append(counts, _count_of_counts(counts))]))


def _sum_pairs(group: pd.DataFrame, codes: WordCodes, folder: str, buckets: int) -> pd.DataFrame:
    """Store the pairs of one bucket and return statistics of their words."""
    (v, w), (before, counts) = _dealt(codes, group, 2, 2)
    _, keys = _chain(v, w)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(_starts(keys))
    before, counts = (np.add.reduceat(x[order], first) for x in (before, counts))
    keys, v, w = keys[first], v[order[first]], w[order[first]]
    of_triples = v == TRIPLE_COUNTS
    triple_counts = np.bincount(w[of_triples].astype(np.int64), counts[of_triples], 4)
    keys, v, w, before, counts = (x[~of_triples] for x in (keys, v, w, before, counts))
    write_arrays(f"{folder}/pairs-{int(group['bucket'].iloc[0])}", _count_table("pairs", keys, total=before))
    words, place = np.unique(np.concatenate([v, w, np.array([PAIR_COUNTS, TRIPLE_COUNTS], np.uint64)]), return_inverse=True)
    first_at, second_at = place[:len(v)], place[len(v):-2]
    table = np.zeros((len(STATISTICS), len(words)), np.int64)
    for row, values in ((0, before), (1, before == 1), (2, before == 2), (3, before > 2), (5, counts)):
        table[row] = np.bincount(first_at, values, len(words))
    table[4] = np.bincount(second_at, minlength=len(words))
    table[:4, place[-2]], table[:4, place[-1]] = _count_of_counts(before), triple_counts
    return pd.DataFrame(_deal(codes, _word_bucket(words, buckets), [words], list(table)))


def _sum_words(group: pd.DataFrame, codes: WordCodes, folder: str) -> pd.DataFrame:
    """Store the statistics of one bucket of words and return what the whole model needs of them."""
    (words,), table = _dealt(codes, group, 1, len(STATISTICS))
    order = np.argsort(words)
    words = words[order]
    first = np.flatnonzero(_starts(words))
    words, table = words[first], np.stack([np.add.reduceat(row[order], first) for row in table])
    pair_counts, triple_counts = (table[:4, words == i].sum(1) for i in (PAIR_COUNTS, TRIPLE_COUNTS))
    real = (words != PAIR_COUNTS) & (words != TRIPLE_COUNTS)
    words, table = words[real], table[:, real]
    (keys,) = _chain(words)
    order = np.argsort(keys)
    write_arrays(f"{folder}/words-{int(group['bucket'].iloc[0])}",
                 _count_table("words", keys[order], **dict(zip(STATISTICS, table[:, order], strict=True))))
    before, count = table[4], table[5]
    sums = [count.sum(), count[words == START].sum(), ((count > 0) & (words != START)).sum(), before.sum(), (before > 0).sum(),
            *_count_of_counts(before), *pair_counts, *triple_counts]
    return pd.DataFrame([sums], columns=SUMS)


def discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more, from the numbers of counts 1 to 4."""
    one, two, three, four = (float(x) for x in counts)
    share = one / (one + 2 * two) if one else 0.5
    found = [1 - 2 * share * two / one if one else 0.5, 2 - 3 * share * three / two if two else 1.0,
             3 - 4 * share * four / three if three else 1.5]
    return np.array([0.0, *[min(max(d, 0.1), limit) for d, limit in zip(found, (1, 2, 3), strict=True)]])


def _discounted(counts: np.ndarray, cut: np.ndarray) -> np.ndarray:
    return np.maximum(counts - cut[np.minimum(counts, 3)], 0)


def _left(total: np.ndarray, once: np.ndarray, twice: np.ndarray, more: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Share that the discounts leave to the shorter context; all of it after a context never seen."""
    return np.where(total > 0, (once * cut[1] + twice * cut[2] + more * cut[3]) / np.maximum(total, 1), 1.0)


@dataclass
class WordModel:
    """A stored model: its folder, number of buckets and the sums that every score needs."""

    folder: str
    buckets: int
    tokens: int = 0
    texts: int = 0
    distinct: int = 0
    pairs: int = 0
    taken: float = 1.0
    word_discounts: np.ndarray = field(default_factory=lambda: discounts(np.zeros(4)))
    pair_discounts: np.ndarray = field(default_factory=lambda: discounts(np.zeros(4)))
    triple_discounts: np.ndarray = field(default_factory=lambda: discounts(np.zeros(4)))
    _open: dict = field(default_factory=dict)

    def _arrays(self, kind: str, bucket: int) -> MappedArrays | None:
        """The arrays of a bucket; None if no training text had anything for it."""
        name = f"{kind}-{bucket}"
        if name not in self._open:
            try:
                self._open[name] = map_arrays(f"{self.folder}/{name}")
            except FileNotFoundError:
                self._open[name] = None
        return self._open[name]

    def _look_up(self, kind: str, table: str, keys: np.ndarray, bucket: np.ndarray,
                 names: tuple[str, ...] = ("total",)) -> np.ndarray:
        """Stored numbers of each key; zeros for keys never seen."""
        out = np.zeros((len(names), len(keys)), np.int64)
        # Ordered lookups touch the mapped files from front to back.
        order = np.argsort(keys)
        order = order[np.argsort(bucket[order], kind="stable")]
        bounds = np.append(np.flatnonzero(_starts(bucket[order])), len(order))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own = order[a:b]
            arrays = self._arrays(kind, int(bucket[own[0]]))
            if arrays:
                at = _find(arrays, f"{table}-more", keys[own])
                hit = at >= 0
                for row, name in enumerate(names):
                    out[row, own[hit]] = arrays[f"{table}-more.{name}"][at[hit]]
                if f"{table}-once.hashes" in arrays:
                    rest = own[~hit]
                    once = rest[_find(arrays, f"{table}-once", keys[rest]) >= 0]
                    for row, name in enumerate(names):
                        out[row, once] = name not in ZERO_IF_SEEN_ONCE
                arrays.release()
        return out

    def chances(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each ``w`` after ``u`` and ``v``, and how often ``w`` occurs in the training texts."""
        words, place = np.unique(np.concatenate([v, w]), return_inverse=True)
        (keys,) = _chain(words)
        *after, before, count = self._look_up("words", "words", keys, _word_bucket(words, self.buckets), STATISTICS)
        v_at, w_at = place[:len(v)], place[len(v):]
        # What the discounts take from all words is shared by them and a word never seen.
        alone = (_discounted(before, self.word_discounts) + self.taken / (self.distinct + 1)) / max(self.pairs, 1)
        p = _left(*after, self.pair_discounts)[v_at] * alone[w_at]
        if self.tokens:  # otherwise no pair is known
            _, keys = _chain(v, w)
            (pair,) = self._look_up("pairs", "pairs", keys, _bucket(v, w, self.buckets))
            p += _discounted(pair, self.pair_discounts) / np.maximum(after[0], 1)[v_at]
            _, contexts, keys = _chain(v, u, w)
            bucket = _bucket(v, u, self.buckets)
            context = self._look_up("triples", "contexts", contexts, bucket, STATISTICS[:4])
            rare = np.flatnonzero(context[0] == 0)
            _, keys_before = _chain(u[rare], v[rare])
            (before_pair,) = self._look_up("pairs", "pairs", keys_before, _bucket(u[rare], v[rare], self.buckets))
            context[:2, rare] = (before_pair > 0) | (v[rare] == START)
            p *= _left(*context, self.triple_discounts)
            # Only a pair that was seen can end a triple that was.
            seen = np.flatnonzero((pair > 0) & (context[0] > 0))
            (triple,) = self._look_up("triples", "triples", keys[seen], bucket[seen])
            p[seen] += _discounted(triple, self.triple_discounts) / context[0, seen]
        return p, np.where(words == END, self.texts, count)[w_at]

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 chances under word counts alone and under the model."""
        u, v, w, size = word_triples(texts)
        chance, count = self.chances(u, v, w)
        base = (count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))
        first = np.cumsum(size) - size
        return {"n_tokens": size, "n_known": np.add.reduceat((count > 0).astype(np.int64), first),
                "base_score": np.add.reduceat(np.log10(base), first), "score": np.add.reduceat(np.log10(chance), first)}


def _find(arrays: dict[str, np.ndarray], name: str, keys: np.ndarray) -> np.ndarray:
    """Position of each key in a table, or -1: binary search within its directory entry."""
    directory, hashes = arrays[f"{name}.directory"], arrays[f"{name}.hashes"]
    if not len(hashes):
        return np.full(len(keys), -1)
    entry = (keys >> np.uint64(64 - DIRECTORY_BITS)).astype(np.int64)
    wanted = (keys >> np.uint64(32 - DIRECTORY_BITS)).astype(np.uint32)
    low, end = directory[entry].astype(np.int64), directory[entry + 1].astype(np.int64)
    high = end
    for _ in range(int((high - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        below = (hashes[np.minimum(middle, len(hashes) - 1)] < wanted) & (low < high)
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
    hit = (low < end) & (hashes[np.minimum(low, len(hashes) - 1)] == wanted)
    return np.where(hit, low, -1)


def train(docs: DataFrame, folder: str) -> WordModel:
    """Count all word triples of ``text`` and store the model in ``folder``, a new shared folder.

    Null texts count as empty: only their end is a token.  Without rows the model knows nothing.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4, -(-size // BUCKET_BYTES))
    codes = _learn_codes(texts, size)
    sums = (texts.mapInArrow(lambda b: _count_triples(b, codes, buckets), _schema(3, 1))
            .groupBy("bucket").applyInPandas(lambda g: _sum_triples(g, codes, folder, buckets), _schema(2, 2))
            .groupBy("bucket").applyInPandas(lambda g: _sum_pairs(g, codes, folder, buckets), _schema(1, len(STATISTICS)))
            .groupBy("bucket").applyInPandas(lambda g: _sum_words(g, codes, folder), ", ".join(f"{name} long" for name in SUMS))
            .agg(*(F.sum(name).alias(name) for name in SUMS)).first())
    if sums.tokens is None:
        return WordModel(folder, buckets)
    by_count = {kind: np.array([sums[f"{kind}_{i}"] for i in (1, 2, 3, 4)]) for kind in ("word", "pair", "triple")}
    cut = {f"{kind}_discounts": discounts(counts) for kind, counts in by_count.items()}
    seen = np.array([*by_count["word"][:2], sums.preceded - by_count["word"][:2].sum()])
    return WordModel(folder, buckets, sums.tokens, sums.texts, sums.distinct + 1,  # and the end of a text
                     sums.pairs, float((seen * cut["word_discounts"][1:]).sum()), **cut)


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` and ``perplexity`` of every whole text."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                found = model.score(batch.column(1))
                found["perplexity"] = 10 ** (-found["score"] / found["n_tokens"])
                yield pa.record_batch([batch.column(0), *map(pa.array, found.values())], names=["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of four fifths of them."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = train(docs.filter(~held_out(5, 1)), shared_folder(spark, "word-model"))
    return score_texts(docs, model).select(
        "doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")
