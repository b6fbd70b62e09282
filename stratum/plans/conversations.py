"""Conversations stored as nested JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.documents import read_documents

CONVERSATION = ("conv_id bigint, turns array<struct<turn: bigint, role: string, text: string>>, "
                "metadata struct<turn_count: bigint>")


def flatten_conversations(spark: SparkSession, path: str) -> DataFrame:
    """One row per turn of the documents at ``path``, with the document's turn count."""
    turns = read_documents(spark, path, CONVERSATION).select("conv_id", "metadata.turn_count", F.explode("turns").alias("t"))
    return turns.select("conv_id", "t.turn", "t.role", "t.text", "turn_count")
