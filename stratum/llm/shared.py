"""Tables, shared folders and connected components used by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import checkpoint_dir
from stratum.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Rows per Arrow batch for operators on texts: whole documents are large rows.
TEXT_BATCH_ROWS = 2000
LARGE_GROUPS = 1000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table; also keeps Arrow batches of texts small for this session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_BATCH_ROWS))
    return read_table(spark, tables_dir, "documents")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint folder, which driver and executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and go on from the files."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back; unlike a checkpoint, later
    reads take only the columns they need."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def distinct_texts(rows: DataFrame, group: str) -> dict:
    """Number of different values of ``text`` by value of ``group``, a column with few values."""
    counts = rows.select(group, F.xxhash64("text").alias("hash")).distinct().groupBy(group).count()
    return {r[group]: r["count"] for r in counts.collect()}


def draw_texts(rows: DataFrame, group: str, share: Column, seed: int) -> DataFrame:
    """``rows`` of a share of the different texts, drawn by a seeded hash; copies within a group come once."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_003)) / 1_000_003
    return (rows.filter(draw < share).withColumn("_hash", F.xxhash64("text"))
            .dropDuplicates([group, "_hash"]).drop("_hash"))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left join of ``rows`` with ``groups``, one row per ``key`` whose ``size`` counts its rows among ``total``.

    A group of more than a thousandth of all rows is joined by broadcast, as there are fewer than a thousand of
    them; so no group, however large, lands in one task.
    """
    large = F.col(size) * LARGE_GROUPS > total
    hot, others = F.broadcast(groups.filter(large)), groups.filter(~large)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(others, key, "left"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); a component is named by its
    smallest node.

    Alternates two steps until nothing changes: link each node's larger neighbours to its smallest
    one, then link each node and its smaller neighbours to the smallest.  Every step is a grouped
    minimum, combined before the shuffle, and a join whose hot keys Spark can split, so a
    component of any size stays distributed.  No edges give no rows.
    """
    pairs = store(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                  .filter("u > v").distinct(), "links")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = (both.filter("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(least, "u")
        pairs = store(joined.filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        # The sum of pair hashes tells whether a round changed the links.
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
