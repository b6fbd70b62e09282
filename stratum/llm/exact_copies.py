"""Remove exact copies of texts with two passes and a Bloom filter, so that unique rows never shuffle.

The first pass counts hashes of the texts and sets the bits of those that occur more than once in a Bloom
filter.  The second pass tests every row against the filter: a row that fails is certainly unique and goes
straight to the result, and only the others are grouped by their full digest.  Everything is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.shared import documents, join_groups, store

HASHES = 2  # bits per repeated text
BITS_PER_TEXT = 16  # about 1.4 percent of the unique rows pass for repeated ones
# The filter is broadcast, so it never grows beyond 256 MB.  From some 130 million repeated texts on, it
# lets more unique rows through to the grouping; the result stays the same.
LARGEST_FILTER = 2**31


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text in which every run of white space is one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


def _bit(hashed: Column, number: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(number), hashed), F.lit(bits)) + 1


def repeated_filter(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """A Bloom filter of the values that ``key`` has more than once: (block, bitmap) rows, and its bits."""
    repeated = store(keys.select(F.xxhash64(key).alias("hash")).groupBy("hash").count().filter("count > 1")
                     .select("hash"), "repeated-hashes")
    wanted = max(repeated.count(), 1) * BITS_PER_TEXT
    bits = min(1 << (wanted - 1).bit_length(), LARGEST_FILTER)
    positions = repeated.select(F.explode(F.array(*[_bit(F.col("hash"), i, bits) for i in range(HASHES)])).alias("bit"))
    return store(positions.groupBy(F.bitmap_bucket_number("bit").alias("block"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")), "bloom-filter"), bits


def perhaps_repeated(rows: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: false only where no other row has the same ``key``.  No row is shuffled."""
    blocks, bits = repeated_filter(rows, key)
    found = F.lit(True)
    for i in range(HASHES):
        bit = _bit(F.xxhash64(key), i, bits)
        position = F.bitmap_bit_position(bit)
        byte = F.conv(F.hex(F.substring(F.col(f"{out}_{i}"), (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        mask = F.element_at(F.array(*[F.lit(1 << b) for b in range(8)]), (position % 8).cast("int") + 1)
        rows = rows.join(F.broadcast(blocks.select(F.col("block").alias(f"{out}_block"), F.col("bitmap").alias(f"{out}_{i}"))),
                         F.bitmap_bucket_number(bit) == F.col(f"{out}_block"), "left").drop(f"{out}_block")
        found = found & F.coalesce(byte.bitwiseAND(mask) != 0, F.lit(False))
    return rows.withColumn(out, found).drop(*[f"{out}_{i}" for i in range(HASHES)])


def mark_copies(rows: DataFrame, key: str) -> DataFrame:
    """Add to every row what others share its ``key``.

    ``keep_id`` is the smallest ``doc_id`` among them, ``group_size`` their number, and ``kept`` says whether
    the row has that id.  Input columns of these names are replaced.  Rows without an id give way to any row
    that has one; where no row of a group has an id, or where rows repeat the id that stays, all of them stay.
    A null ``key`` equals no other.  An empty table gives an empty result.
    """
    rows = rows.drop("keep_id", "group_size", "kept")
    tested = perhaps_repeated(rows, key, "_repeated")
    some = tested.filter("_repeated").drop("_repeated")
    groups = store(some.groupBy(key).agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                   .filter("group_size > 1"), "copy-groups")
    alone = tested.filter("NOT _repeated").select(
        *rows.columns, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    shared = join_groups(some, groups, key, "group_size", rows.count()).select(
        *rows.columns, F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"))
    return alone.unionByName(shared).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts: the one with the smallest ``doc_id``."""
    clashing = [c for c in ("keep_id", "group_size", "kept") if c in docs.columns]
    safe = docs.withColumnsRenamed({c: f"_own_{c}" for c in clashing})
    marked = mark_copies(safe.withColumn("_digest", text_digest("text")), "_digest").filter("kept")
    return marked.select(*[F.col(f"_own_{c}" if c in clashing else c).alias(c) for c in docs.columns])


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: which one of its equals stays, and how many there are."""
    digests = documents(spark, tables_dir).select("doc_id", text_digest("text").alias("text_sha256"))
    return mark_copies(store(digests, "digests"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
