"""Drop lines that recur across documents, also where some of their fields differ.

Lines go down a template tree of fixed depth: first by their number of tokens, then by their leading tokens.
The earliest line of a leaf is its template.  A later line follows it if they differ in fields of a few tokens
only; a longer run of new words is text of its own, and the line stays.  As fields can stand anywhere, a line
also enters the tree by its other parts, the later ones counted from its end, and so meets lines that begin
differently or have a token more.  Tokens with a digit are variable fields from the start.

Rows of figures and lines of few tokens have no room for fields and are compared as they are.  Short lines
also count together with those that follow, so a passage broken into short lines is found as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.shared import documents, join_groups, store
from stratum.llm.words import INVERSE_BASE, mix, powers, split_words, text_bytes

LONG_LINE = 8  # tokens from which a line can be a template
LONG_BYTES = 40  # a line of few tokens, as in a script without spaces, is long from here on
PART = 8  # least tokens of a part that makes a leaf alone; smaller parts do so in pairs
FIELD = 3  # most tokens of an open field
FIXED = 0.75  # least share of a line's tokens that its template holds
LINE_ROWS = "doc long, text_hash long, at array<int>, key long, short boolean, tokens binary"


class _Runs:
    """Hashes of runs of tokens, from sums over all tokens."""

    def __init__(self, hashes: np.ndarray):
        self.down = powers(len(hashes) + 1, INVERSE_BASE)
        self.sums = np.append(np.uint64(0), np.cumsum(hashes * powers(len(hashes) + 1)[:-1]))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def _layout(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Into how many parts lines of ``count`` tokens are cut, and the tokens of each part."""
    parts = np.left_shift(1, np.log2(np.maximum(count // PART, 4)).astype(np.int64))
    return parts, count // parts


def _leaves(runs: _Runs, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaves of the lines ``start[i]:end[i]`` and the line of each, in order of lines."""
    count = end - start
    layouts = [_layout(count), _layout(count + 1)]  # a line with one more token may be cut in another way
    moved = (layouts[0][0] != layouts[1][0]) | (layouts[0][1] != layouts[1][1])
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for (parts, size), entered in zip(layouts, (np.ones(len(count), bool), moved), strict=True):
        for number in np.unique(parts[entered]):
            own = np.flatnonzero(entered & (parts == number))
            i, width = np.arange(number), size[own][:, None]
            first = np.where(i < number // 2, start[own][:, None] + i * width, end[own][:, None] - (number - i) * width)
            part = runs(first, first + width) + (i + number).astype(np.uint64)
            alone = size[own] >= PART
            a, b = np.triu_indices(number, 1)
            for chosen, leaf in ((alone, mix(part[alone])), (~alone, mix(mix(part[~alone][:, a]) + part[~alone][:, b]))):
                keys.append(leaf.ravel())
                owners.append(np.repeat(own[chosen], leaf.shape[1]))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(keys)[order], owner[order]


def _lists(values: np.ndarray, owner: np.ndarray, rows: int) -> pa.Array:
    """One list per row from values in order of their rows."""
    offsets = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def leaves(lines: pa.Array) -> pa.Array:
    """The leaves that each line enters, from its tokens of two bytes each."""
    lines = lines.cast(pa.large_binary())
    offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    runs = _Runs(mix(data.copy().view(np.uint16).astype(np.uint64) + np.uint64(1)))
    keys, owner = _leaves(runs, offsets[:-1] // 2, offsets[1:] // 2)
    return _lists(keys.view(np.int64), owner, len(lines))


def find_lines(ids: pa.Array, text_hashes: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """A row for each line that is not blank, and one for each run of lines that begins with a short one."""
    words = split_words(texts)
    hashes = words.hashes(fold_case=False)
    digits = np.append(0, np.cumsum((words.data >= 0x30) & (words.data <= 0x39)))
    variable = digits[words.ends] > digits[words.starts]
    breaks = np.append(0, np.cumsum(words.data == 0x0A))
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    line = breaks[words.starts] + row  # grows with every line and every text
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1]))[:len(line)]
    bounds = np.append(first, len(line))
    count, text = np.diff(bounds), row[first]
    at = (breaks[words.starts[first]] - breaks[text_bytes(texts)[1][:-1]][text]).astype(np.int32)
    fixed = count - np.diff(np.append(0, np.cumsum(variable))[bounds])
    worded = (fixed >= LONG_LINE) & (2 * fixed >= count)

    # Every line as it is.  Runs of one character do not make a line of few tokens long.
    whole = _Runs(hashes)
    key = whole(bounds[:-1], bounds[1:])
    varied = np.append(0, np.cumsum(words.data != np.append(np.zeros(3, np.uint8), words.data)[:len(words.data)]))
    size = varied[words.ends[bounds[1:] - 1]] - varied[words.starts[first]]
    short = (count < LONG_LINE) & (size < LONG_BYTES)

    # Lines mainly of words without their variable tokens.
    counted = ~variable & np.repeat(worded, count)
    inner = np.append(0, np.cumsum(counted))[bounds]
    runs, own = _Runs(hashes[counted]), np.flatnonzero(worded)
    key[own] = mix(runs(inner[own], inner[own + 1]) + np.uint64(1))

    # Runs of lines: from a short one as far as it takes to be long.
    begin = np.flatnonzero(count < LONG_LINE)
    last = np.searchsorted(bounds, bounds[begin] + LONG_LINE) - 1
    inside = last < len(count)
    begin, last = begin[inside], last[inside]
    begin, last = (x[text[begin] == text[last]] for x in (begin, last))
    joined = mix(whole(bounds[begin], bounds[last + 1]) + np.uint64(2))

    lines, rows = len(count), len(count) + len(begin)
    head, length = np.append(np.arange(lines), begin), np.append(np.ones(lines, np.int64), last - begin + 1)
    covered = np.repeat(head, length) + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    # Two bytes a token are enough to find leaves and to compare the lines that share one.
    tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), lines, [
        pa.py_buffer(np.packbits(worded, bitorder="little")), pa.py_buffer(2 * inner.astype(np.int64)),
        pa.py_buffer(hashes[counted].astype(np.uint16))])
    tokens = pa.concat_arrays([tokens.cast(pa.binary()), pa.nulls(len(begin), pa.binary())])
    places = pa.array(text[head])
    return pa.record_batch({
        "doc": ids.take(places), "text_hash": text_hashes.take(places),
        "at": _lists(at[covered], np.repeat(np.arange(rows), length), rows),
        "key": pa.array(np.append(key, joined).view(np.int64)),
        "short": pa.array(np.append(short, np.zeros(len(begin), bool))), "tokens": tokens})


def _all_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            yield find_lines(*batch.slice(start, 512).columns)


def follows(line: bytes, template: bytes) -> bool:
    """Whether two lines, of two bytes a token, differ in fields of at most ``FIELD`` tokens only."""
    a, b = memoryview(line).cast("H").tolist(), memoryview(template).cast("H").tolist()
    i = j = same = 0
    steps = sorted(((x, y) for x in range(FIELD + 1) for y in range(FIELD + 1) if x + y), key=lambda s: (max(s), sum(s)))
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            i, j, same = i + 1, j + 1, same + 1
            continue
        for x, y in steps:  # the field ends where two tokens agree again, or both lines end
            if i + x <= len(a) and j + y <= len(b) and a[i + x:i + x + 2] == b[j + y:j + y + 2]:
                i, j = i + x, j + y
                break
        else:
            return False
    return max(len(a) - i, len(b) - j) <= FIELD and same >= FIXED * len(a)


def _follow_templates(groups: DataFrame) -> DataFrame:
    """``key`` of the lines that follow a template of an earlier document."""
    entered = F.arrow_udf(leaves, "array<long>")("tokens")
    tree = store(groups.filter("tokens IS NOT NULL").select("key", "first", F.explode(entered).alias("leaf")), "tree")
    templates = store(tree.groupBy("leaf").agg(F.min(F.struct("first", "key")).alias("template"), F.count(F.lit(1)).alias("n"))
                      .filter("n > 1"), "templates")
    met = store(join_groups(tree, templates, "leaf", "n", tree.count()).filter("template.first < first")
                .select("key", F.col("template.key").alias("other")).distinct(), "met")
    tokens = groups.select("key", "tokens")
    used = (met.groupBy("other").agg(F.count(F.lit(1)).alias("n"))
            .join(tokens.select(F.col("key").alias("other"), F.col("tokens").alias("template")), "other"))
    pairs = join_groups(met.join(tokens, "key"), store(used, "used-templates"), "other", "n", met.count())
    alike = F.arrow_udf(lambda a, b: pa.array([follows(x.as_py(), y.as_py()) for x, y in zip(a, b, strict=True)], pa.bool_()),
                        "boolean")
    return pairs.filter(alike("tokens", "template")).select("key").distinct()


def drop_recurring_lines(docs: DataFrame, short_min_docs: int = 20) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    A line recurs when a document with a smaller id holds it or its template.  Lines of few tokens and few
    bytes also meet by chance: outside a longer passage that recurs, ``short_min_docs`` documents must hold them.
    The document with the smallest id keeps its lines, so every passage stays in the corpus once.  Lines
    within one document are never compared.  Blank lines stay.  Null texts stay null; documents without an
    id are kept as they are; repeated rows of an id count as one document.  Input columns named ``n_lines`` or
    ``n_dropped`` are replaced.  An empty table gives an empty result.
    """
    text_hash = F.xxhash64(F.col("text").cast("string"))
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc"), text_hash.alias("text_hash"), F.col("text").cast("string").alias("text"))
    lines = store(texts.mapInArrow(_all_lines, LINE_ROWS), "lines")
    groups = store(lines.groupBy("key").agg(
        F.min("doc").alias("first"), F.count(F.lit(1)).alias("n"), F.any_value("short").alias("short"),
        F.any_value("tokens").alias("tokens")), "line-groups")
    common = (lines.filter("short").select("key", "doc").distinct().groupBy("key").count()
              .filter(F.col("count") >= short_min_docs).select("key", F.lit(True).alias("common")))
    followers = _follow_templates(groups).withColumn("follows", F.lit(True))
    found = (groups.select("key", "first", "n", "short").join(common, "key", "left").join(followers, "key", "left")
             .filter("follows OR (n > 1 AND (common OR NOT short))"))
    dropped = (join_groups(lines.select("key", "doc", "text_hash", "at"), store(found, "recurring"), "key", "n", lines.count())
               .filter("follows OR doc > first").select("doc", "text_hash", F.explode("at").alias("at"))
               .groupBy("doc", "text_hash").agg(F.collect_set("at").alias("_dropped")))

    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    marked = (docs.select(*columns, F.col("doc_id").cast("long").alias("_doc"), text_hash.alias("_hash"))
              .join(dropped.withColumnsRenamed({"doc": "_doc", "text_hash": "_hash"}), ["_doc", "_hash"], "left"))
    all_lines = F.split("text", "\n")
    kept = F.filter(F.transform(all_lines, lambda line, i: F.struct(line.alias("line"), i.alias("i"))),
                    lambda s: ~F.array_contains("_dropped", s["i"]))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda s: s["line"]), "\n"))
    return marked.select(
        *[text.alias(c) if c == "text" else F.col(c) for c in columns],
        F.coalesce(F.size(all_lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_dropped"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines left after recurring templates are dropped."""
    return drop_recurring_lines(documents(spark, tables_dir).select("doc_id", "text"))
