"""Nearest vectors by cosine, from robust-pruned neighbour graphs over shards of the table.

Equal vectors are one node of a graph that carries their smallest ids.  Nodes are dealt into shards of a
few thousand by hash, each shard's graph is built in its own task, and a beam search runs for every query in
every shard.  The scores of what it finds are computed in double precision from the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.shared import store
from stratum.llm.vector_graph import beam_search, build_graph
from stratum.sources.tables import read_table

SHARD_NODES = 2048
QUERY_BLOCK = 512


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) without vectors that are null, zero, hold null or non-finite components, or have
    another length than most."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0)))
    lengths = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("v") == (lengths["n"] if lengths else 0))


def _unit(v: np.ndarray) -> np.ndarray:
    v = v / np.abs(v).max(1, keepdims=True)  # keeps the squares of extreme values finite
    return v / np.sqrt((v * v).sum(1, keepdims=True))


def graph_shards(vectors: DataFrame, k: int) -> DataFrame:
    """One row per shard: its original vectors, graph, entry node, and up to ``k`` + 1 ids per node.

    More ids of equal vectors can never be among the ``k`` nearest, as ties go to smaller ids.
    """
    first = (vectors.withColumn("at", F.row_number().over(Window.partitionBy("v").orderBy("vec_id")))
             .filter(F.col("at") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    nodes = store(first, "vector-classes")
    shards = max(1, -(-nodes.count() // SHARD_NODES))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        v = np.stack(group["v"].to_numpy())
        graph, entry = build_graph(_unit(v).astype(np.float32))
        return pd.DataFrame({"shard": group["shard"][:1], "dims": [v.shape[1]], "v": [v.tobytes()], "entry": [entry],
                             "graph": [graph.astype(np.int32).tobytes()], "ids": [list(map(list, group["ids"]))]})

    placed = nodes.withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int"))
    # A fixed number of partitions: the rows are few but the work on them is not, so tasks must not be merged.
    return store(placed.repartition(shards, "shard").groupBy("shard").applyInPandas(
        build, "shard int, dims int, v binary, entry int, graph binary, ids array<array<long>>"), "vector-graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors nearest to each query by cosine, itself excluded.

    Both tables have ``vec_id`` and ``embedding``.  Vectors that ``usable_vectors`` leaves out take no part.  Ties
    go to the smaller id; fewer candidates than ``k`` give fewer rows; repeated ids of equal vectors count once.
    """
    usable = usable_vectors(vectors).dropDuplicates(["vec_id"])
    shards = graph_shards(usable, k)
    asked = usable_vectors(queries).dropDuplicates(["vec_id"])
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    # Every block of queries meets every shard once; both are packed into single rows.
    # They are stored first, so that Spark knows their size and sends them to the shards as a whole only if they are few.
    blocked = store(asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
                    .agg(F.collect_list(F.struct("vec_id", "v")).alias("asked")), "query-blocks")
    work = shards.crossJoin(blocked.select("asked"))

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("dims", "v", "graph", "entry", "ids", "asked")}
                base = _unit(np.frombuffer(row["v"]).reshape(-1, row["dims"]))
                graph = np.frombuffer(row["graph"], np.int32).reshape(len(base), -1)
                own = np.array([q["vec_id"] for q in row["asked"]])
                q = _unit(np.array([q["v"] for q in row["asked"]]))
                found, _ = beam_search(base.astype(np.float32), graph, row["entry"], q.astype(np.float32))
                score = np.einsum("qd,qcd->qc", q, base[found])
                size = np.array([len(x) for x in row["ids"]] + [0])
                width = size.max()
                ids = np.full((len(size), width), -1)
                for node, members in enumerate(row["ids"]):
                    ids[node, :len(members)] = members
                vec = ids[found].reshape(len(q), -1)
                score = np.where(vec >= 0, np.repeat(score, width, axis=1), -np.inf)
                score[vec == own[:, None]] = -np.inf
                best = np.lexsort((vec, -score), axis=1)[:, :k]
                rows = np.repeat(own, best.shape[1]), np.take_along_axis(vec, best, 1).ravel(), np.take_along_axis(score, best, 1).ravel()
                good = np.isfinite(rows[2])
                yield pa.record_batch([pa.array(x[good]) for x in rows], names=["query_id", "vec_id", "score"])

    found = work.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
