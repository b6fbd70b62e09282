"""Group near-identical documents with HyperMinHash sketches and exact confirmation.

A document is the set of its word shingles.  Its sketch has one register per hash function: the number
of leading zero bits of the smallest hash and the ten bits after them, 16 bits instead of 32.  Four
registers packed into one long form a band; documents that share a band are candidates.  A Jaccard
estimate from the registers, corrected for registers that agree by chance, drops most false candidates,
and the rest are compared on their full shingle sets.  32 bands miss a pair at similarity 0.8 with a
chance of 5 in 100 million.

Within a band, documents are first compared with one or two anchors, which joins most of a large group with
a few comparisons per document.  Only documents of a band that are still in different groups are then
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.shared import connected_components, documents, store
from stratum.llm.words import mix, shingles, split_words

BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
# An estimate below the limit by this much (five standard errors) rules a pair out.
ESTIMATE_MARGIN = 0.18
BLOCK_DOCUMENTS = 128

_FACTORS, _SHIFTS = np.random.default_rng(11).integers(0, 2**32, (2, REGISTERS), dtype=np.uint32)
_FACTORS |= np.uint32(1)

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>"


def registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each non-empty set, as (sets, REGISTERS) of 16 bits."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    smallest = np.empty((len(offsets) - 1, REGISTERS), np.uint32)
    permuted = np.empty_like(values)
    for k in range(REGISTERS):
        np.multiply(values, _FACTORS[k], out=permuted)
        np.add(permuted, _SHIFTS[k], out=permuted)
        smallest[:, k] = np.minimum.reduceat(permuted, offsets[:-1])
    length = np.frexp(smallest.astype(np.float64))[1]  # bits of the value; 0 for the value 0
    zeros = (32 - length).astype(np.uint64)
    after = (smallest.astype(np.uint64) << (zeros + np.uint64(1))) & np.uint64(0xFFFFFFFF)
    return ((zeros << np.uint64(MANTISSA_BITS)) | (after >> np.uint64(32 - MANTISSA_BITS))).astype(np.uint16)


def sketch_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            batch = whole.slice(at, 256)
            sets, offsets = shingles(split_words(batch.column(1)), size)
            counts = np.diff(offsets)
            filled = np.flatnonzero(counts)
            sums = np.zeros((2, len(counts)), np.uint64)
            bands = np.zeros((0, BANDS), np.int64)
            if len(filled):
                own = np.append(offsets[:-1][filled], offsets[-1])
                # Two independent sums over the distinct shingles identify a set whatever its order.
                sums[0, filled] = np.add.reduceat(mix(sets + np.uint64(1)), own[:-1])
                sums[1, filled] = np.add.reduceat(mix(sets ^ np.uint64(0xA5A5A5A5A5A5A5A5)), own[:-1])
                bands = registers(sets, own).view(np.int64)
            lengths = np.zeros(len(counts) + 1, np.int32)
            np.cumsum((counts > 0) * BANDS, out=lengths[1:])
            yield pa.record_batch([
                batch.column(0), pa.array(counts), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(lengths), pa.array(bands.ravel()))],
                names=["doc_id", "n_shingles", "set_low", "set_high", "bands"])


def _list_rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint16).reshape(-1, REGISTERS)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard estimates from register rows, corrected for chance agreement.

    Smallest hashes of different shingles agree in a register if they have as many leading zeros and
    the same bits after them; the chance follows from the set sizes.
    """
    zeros = np.arange(33)[None, :]

    def share(size: np.ndarray) -> np.ndarray:
        n = size[:, None].astype(np.float64)
        return np.power(1 - 2.0 ** -(zeros + 1), n) - np.where(zeros == 0, 0, np.power(1 - 2.0 ** -zeros, n))

    chance = (share(size_a) * share(size_b)).sum(1) / 2**MANTISSA_BITS
    return ((a == b).mean(1) - chance) / (1 - chance)


def probable_pairs(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sketches do not rule out the similarity."""
    def keep(batches):
        for batch in batches:
            size = [batch.column(i).to_numpy() for i in (3, 5)]
            estimate = estimated_similarity(_list_rows(batch.column(2)), _list_rows(batch.column(4)), *size)
            yield batch.select([0, 1]).filter(pa.array(estimate >= similarity - ESTIMATE_MARGIN))

    side = {s: sketches.select(F.col("doc_id").alias(s), F.col("bands").alias(f"bands_{s}"),
                               F.col("n_shingles").alias(f"n_{s}")) for s in "ab"}
    both = pairs.join(side["a"], "a").join(side["b"], "b")
    return both.select("a", "b", "bands_a", "n_a", "bands_b", "n_b").mapInArrow(keep, "a long, b long")


def confirmed_pairs(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets meet ``100 * common >= percent * union``."""
    def keep(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                (left, lo), (right, ro) = (shingles(split_words(batch.column(i)), size) for i in (2, 3))
                good = np.zeros(batch.num_rows, bool)
                for i in range(batch.num_rows):
                    x, y = left[lo[i]:lo[i + 1]], right[ro[i]:ro[i + 1]]
                    both = np.sort(np.concatenate([x, y]))
                    common = int((both[1:] == both[:-1]).sum())
                    good[i] = common > 0 and 100 * common >= percent * (len(both) - common)
                yield batch.select([0, 1]).filter(pa.array(good))

    texts = docs.select("doc_id", "text")
    joined = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
              .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(keep, "a long, b long")


def near_copy_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their sets of ``shingle_words`` consecutive words have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the one document of each group that bears it.  A text with fewer words is one
    shingle; null and blank texts have none and are linked with nothing.  Rows without an id stay, are kept
    and have no component.  Rows that repeat an id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = store(docs.mapInArrow(lambda b: sketch_batches(b, shingle_words), SKETCH_SCHEMA), "sketches")
    # Equal sets are one class from here on, represented by its smallest id.
    classes = store(sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
                    .groupBy("set_low", "set_high").agg(F.min("doc_id").alias("rep")), "classes")
    reps = store(sketches.join(classes.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
                 .dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "bands"), "representatives")
    banded = reps.select("doc_id", F.posexplode("bands").alias("band", "key"))
    anchors = (banded.groupBy("band", "key").agg(F.min("doc_id").alias("anchor"), F.max("doc_id").alias("last"))
               .filter("anchor < last").drop("last"))
    shared = store(banded.join(anchors, ["band", "key"]), "shared-bands")

    def links_of(pairs: DataFrame) -> DataFrame:
        return store(confirmed_pairs(probable_pairs(pairs, reps, percent / 100), docs, shingle_words, percent), "links")

    links = links_of(shared.filter("doc_id > anchor")
                     .select(F.col("anchor").alias("a"), F.col("doc_id").alias("b")).distinct())
    groups = _groups(links)
    # An anchor at the edge of a large group misses part of it.  A second one, drawn anew in every band,
    # meets almost all of the rest.
    drawn = _open_bands(shared, groups, reps)
    draw = F.struct(F.xxhash64("band", "doc_id").alias("h"), "doc_id", "group")
    second = drawn.groupBy("band", "key").agg(F.min(draw).alias("anchor"))
    links = links.unionByName(links_of(
        drawn.join(second, ["band", "key"]).filter(F.col("group") != F.col("anchor.group"))
        .select(F.least("doc_id", "anchor.doc_id").alias("a"), F.greatest("doc_id", "anchor.doc_id").alias("b")).distinct()))
    groups = _groups(links)
    # What is still apart is compared with all others of its bands: in blocks around a large group, pair by
    # pair elsewhere.
    rest = _with_homes(_open_bands(shared, groups, reps), groups)
    a, b = rest.alias("a"), rest.alias("b")
    # Of the bands that two documents share, only the first yields the pair.
    first_shared = F.expr("array_position(zip_with(a.bands, b.bands, (x, y) -> x = y), true) = a.band + 1")
    apart = links_of(
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
               & (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.group") != F.col("b.group"))
               & (F.col("a.home") != F.col("b.home")) & first_shared)
        .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")))
    around = store(_linked_in_blocks(rest.select("doc_id", "group", "home").distinct(), docs, shingle_words, percent), "links")
    more = apart.unionByName(around)
    if not more.isEmpty():
        groups = _groups(links.unionByName(more))

    # A repeated id with different texts has several classes; the smallest component stands for all.
    of_class = (classes.join(groups, classes["rep"] == groups["node"], "left")
                .select("set_low", "set_high", F.coalesce("component", "rep").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "set_low", "set_high")
            .join(of_class, ["set_low", "set_high"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _open_bands(shared: DataFrame, groups: DataFrame, reps: DataFrame) -> DataFrame:
    """The bands whose documents are in more than one group, with each document's group and bands."""
    grouped = (shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("band", "key", "doc_id", F.coalesce("component", "doc_id").alias("group")))
    mixed = (grouped.groupBy("band", "key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .filter("low < high").select("band", "key"))
    return store(grouped.join(mixed, ["band", "key"]).join(reps.select("doc_id", "bands"), "doc_id"), "open-bands")


def _with_homes(rest: DataFrame, groups: DataFrame) -> DataFrame:
    """Give each document of the open bands a home: the largest group that any of its bands meets."""
    sizes = groups.groupBy(F.col("component").alias("group")).count()
    sized = rest.join(sizes, "group", "left").withColumn("size", F.struct(F.coalesce("count", F.lit(1)).alias("n"), "group"))
    largest = sized.groupBy("band", "key").agg(F.max("size").alias("size"))
    homes = (rest.select("band", "key", "doc_id").join(largest, ["band", "key"])
             .groupBy("doc_id").agg(F.max("size")["group"].alias("home")))
    return store(rest.join(homes, "doc_id"), "homes")


def _linked_in_blocks(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Linked pairs among documents (doc_id, group, home) that share a home but not a group.

    A home's documents are packed into blocks.  Each pair of blocks is one row, and one matrix product counts
    what its documents have in common, so the many near misses around a large group never become rows.
    """
    homes = (members.groupBy("home").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
             .filter("low < high").select("home", F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("blocks")))
    packed = store(members.join(homes, "home").join(docs.select("doc_id", "text").dropDuplicates(["doc_id"]), "doc_id")
                   .groupBy("home", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block"))
                   .agg(F.collect_list(F.struct("doc_id", "group", "text")).alias("docs")), "blocks")
    a, b = packed.alias("a"), packed.alias("b")
    units = (a.join(b, (F.col("a.home") == F.col("b.home")) & (F.col("a.block") <= F.col("b.block")))
             .select(F.col("a.docs").alias("a"), F.col("b.docs").alias("b")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (ids, group, sets, place), (ids2, group2, sets2, place2) = (
                    _block_sets(batch.column(c)[row].values, size) for c in (0, 1))
                common = _common_counts(sets, place, len(ids), sets2, place2, len(ids2))
                union = np.bincount(place, minlength=len(ids))[:, None] + np.bincount(place2, minlength=len(ids2)) - common
                good = (common > 0) & (100 * common >= percent * union) & (group[:, None] != group2)
                i, j = np.nonzero(good)
                yield pa.record_batch([pa.array(np.minimum(ids[i], ids2[j])), pa.array(np.maximum(ids[i], ids2[j]))], names=["a", "b"])

    return units.mapInArrow(compare, "a long, b long")


def _block_sets(docs: pa.StructArray, size: int) -> tuple[np.ndarray, ...]:
    """Ids, groups, all shingles of a block, and the place of the document that each belongs to."""
    sets, offsets = shingles(split_words(docs.field("text")), size)
    return (docs.field("doc_id").to_numpy(), docs.field("group").to_numpy(), sets,
            np.repeat(np.arange(len(docs)), np.diff(offsets)))


def _common_counts(x: np.ndarray, x_row: np.ndarray, rows: int, y: np.ndarray, y_row: np.ndarray, columns: int) -> np.ndarray:
    """How many values each set of ``x`` shares with each set of ``y``."""
    values = np.intersect1d(x, y)
    out = np.zeros((rows, columns), np.float32)
    for at in range(0, len(values), 8192):  # bounds the size of the matrices
        part = values[at:at + 8192]
        sides = []
        for own, row, count in ((x, x_row, rows), (y, y_row, columns)):
            place = np.minimum(np.searchsorted(part, own), len(part) - 1)
            hit = part[place] == own
            matrix = np.zeros((count, len(part)), np.float32)
            matrix[row[hit], place[hit]] = 1
            sides.append(matrix)
        out += sides[0] @ sides[1].T
    return out.astype(np.int64)


def _groups(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id."""
    lost = near_copy_groups(docs, shingle_words, percent).filter("NOT kept").select("doc_id").distinct()
    return docs.join(lost, "doc_id", "left_anti").select(docs.columns)


def near_copies_of_two_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_copy_groups(documents(spark, tables_dir), shingle_words=2)
