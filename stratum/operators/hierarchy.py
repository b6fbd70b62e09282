"""Trees stored as (node, parent) adjacency lists: depth, root, subtree sizes and number ranges.

``tree_levels`` uses pointer doubling: every node keeps a pointer to an
ancestor and the distance to it, and each round replaces the pointer with the
ancestor's own pointer, so distances double per round.  A chain of depth d
needs about log2(d) + 1 rounds, each a single join, whatever the tree's shape.
Nodes whose chain ends at a missing parent, or runs in a cycle, never reach a
root and are left out; the round limit is log2(nodes) + 2, so a cycle cannot
keep the job running.  Each round's state is checkpointed to the shared
checkpoint folder, which keeps the plan small and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.keys import running_total
from stratum.session import reliable_checkpoint


def tree_levels(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """``(node, parent, root, level)`` for every node whose parent chain reaches a root.

    A root has a NULL parent and level 0; its children have level 1, and so on.
    """
    base = nodes.select(F.col(node).alias("_n"), F.col(parent).alias("_p"))
    is_root = F.col("_p").isNull()
    state = base.select(
        "_n", "_p",
        F.when(is_root, F.col("_n")).otherwise(F.col("_p")).alias("_anc"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).alias("_dist"),
        is_root.alias("_done"))
    state = reliable_checkpoint(state)
    rounds = state.count().bit_length() + 2
    for _ in range(rounds):
        pending = state.filter(~F.col("_done"))
        if pending.isEmpty():
            break
        ancestors = state.select(F.col("_n").alias("_a_n"), F.col("_anc").alias("_a_anc"),
                                 F.col("_dist").alias("_a_dist"), F.col("_done").alias("_a_done"))
        jumped = pending.join(ancestors, pending._anc == ancestors._a_n).select(
            "_n", "_p", F.col("_a_anc").alias("_anc"),
            (F.col("_dist") + F.col("_a_dist")).alias("_dist"), F.col("_a_done").alias("_done"))
        state = reliable_checkpoint(state.filter(F.col("_done")).unionByName(jumped))
    return state.filter(F.col("_done")).select(
        F.col("_n").alias(node), F.col("_p").alias(parent),
        F.col("_anc").alias("root"), F.col("_dist").cast("int").alias("level"))


def subtree_totals(levels: DataFrame, node: str, parent: str) -> DataFrame:
    """Direct reports, all reports and depth below, for every node of a leveled tree.

    Doubles the distance in every round.  Each node keeps the number of nodes fewer than ``reach`` levels below it,
    itself included, and a pointer to its ancestor exactly ``reach`` levels up.  Adding the totals of the nodes that
    point at it doubles the reach, so a tree of depth d takes about log2(d) rounds with one row per node.
    """
    levels = levels.select(F.col(node).alias("_n"), F.col(parent).alias("_up"))
    direct = levels.filter(F.col("_up").isNotNull()).groupBy(F.col("_up").alias("_of")).agg(
        F.count(F.lit(1)).alias("direct_reports"))
    state = reliable_checkpoint(levels.select("_n", "_up", F.lit(1).cast("long").alias("_size"), F.lit(0).alias("_height")))
    reach = 1
    while not state.filter(F.col("_up").isNotNull()).isEmpty():
        below = state.filter(F.col("_up").isNotNull()).groupBy(F.col("_up").alias("_of")).agg(
            F.sum("_size").alias("_more"), (F.max("_height") + reach).alias("_deeper"))
        further = state.select(F.col("_n").alias("_mid"), F.col("_up").alias("_next"))
        state = reliable_checkpoint(
            state.join(below, state["_n"] == below["_of"], "left").join(further, F.col("_up") == F.col("_mid"), "left")
            .select("_n", F.col("_next").alias("_up"), (F.col("_size") + F.coalesce("_more", F.lit(0))).alias("_size"),
                    F.greatest("_height", F.coalesce("_deeper", F.lit(0))).alias("_height")))
        reach *= 2
    return state.join(direct, state["_n"] == direct["_of"], "left").select(
        F.col("_n").alias(node), F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"),
        (F.col("_size") - 1).alias("all_reports"), F.col("_height").cast("int").alias("max_depth_below"))


def tree_intervals(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """``(node, first_number, last_number, members)`` for every node whose parent chain reaches a root.

    Numbers run from 1 without gaps, and a node's members are exactly those with numbers from its first to its last:
    a subtree is found by a range filter instead of a walk.  A node's first number follows its parent's after the
    members of its earlier siblings, so it is a sum over the way to the root.  Adding the sums of ancestors doubles
    the way covered in each round.  A parent may have any number of children, as they are summed in ranges.
    """
    levels = reliable_checkpoint(tree_levels(nodes, node, parent))
    members = subtree_totals(levels, node, parent).select(F.col(node).alias("_n"), (F.col("all_reports") + 1).alias("_members"))
    sized = levels.select(F.col(node).alias("_n"), F.col(parent).alias("_up")).join(members, "_n")
    summed = running_total(sized, ["_up", "_n"], "_members", "_upto").withColumn("_before", F.col("_upto") - F.col("_members"))
    # Roots come first in this order, so their sums start at 0.
    starts = summed.filter("_up IS NOT NULL").groupBy(F.col("_up").alias("_of")).agg(F.min("_before").alias("_start"))
    state = summed.join(starts, F.col("_up") == F.col("_of"), "left").select(
        "_n", "_up", "_members", (F.col("_before") - F.coalesce("_start", F.lit(0)) + 1).alias("_first"))
    state = reliable_checkpoint(state)
    while not state.filter("_up IS NOT NULL").isEmpty():
        above = state.select(F.col("_n").alias("_mid"), F.col("_up").alias("_next"), F.col("_first").alias("_add"))
        state = reliable_checkpoint(state.join(above, F.col("_up") == F.col("_mid"), "left").select(
            "_n", F.col("_next").alias("_up"), "_members", (F.col("_first") + F.coalesce("_add", F.lit(0))).alias("_first")))
    return state.select(F.col("_n").alias(node), F.col("_first").alias("first_number"),
                        (F.col("_first") + F.col("_members") - 1).alias("last_number"), F.col("_members").alias("members"))
