"""Deal documents into training shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  The rank divided by the source's
size spreads every source evenly over 0 to 1; all rows are ordered by that fraction and cut into
shards of equal row counts.  Both ranks come from range partitions, so neither a source that holds
most rows nor the whole table is ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.shared import documents
from stratum.operators.keys import surrogate_key


def interleave_sources(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0 upwards without gaps) to every row.

    ``rows`` needs ``doc_id`` and ``source``.  Shards differ by at most one row, and each source's
    share of a shard differs from its share of the table by at most about one row.  Rows without a
    source form one source of their own; equal rows, rows without an id and an empty table are fine.
    """
    columns = rows.columns
    shuffled = rows.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id"))
    placed = surrogate_key(shuffled, ["source", "_draw", "doc_id"], "_place")
    sizes = (placed.groupBy(F.col("source").alias("_source"))
             .agg(F.min("_place").alias("_low"), F.count(F.lit(1)).alias("_size")))
    ranked = (placed.join(sizes, placed["source"].eqNullSafe(sizes["_source"]))
              .withColumn("_fraction", (F.col("_place") - F.col("_low") + 0.5) / F.col("_size")))
    order = surrogate_key(ranked.select(*columns, "_draw", "_fraction"), ["_fraction", "_draw", "doc_id"], "_order")
    total = order.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    at = F.col("_order") - 1
    shard = F.expr(f"CAST((_order - 1) * {shards} DIV {max(total, 1)} AS INT)")
    # The first row of shard s is the smallest position p with p * shards >= s * total.
    start = F.expr(f"(CAST(shard AS BIGINT) * {total} + {shards - 1}) DIV {shards}")
    return order.withColumn("shard", shard).withColumn("slot", at - start).select(*columns, "shard", "slot")


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of all documents, with each text's size and checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents(spark, tables_dir).select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return interleave_sources(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
