"""Root finding over parent pointers by pointer jumping.

Each round joins the unresolved rows with the whole state on their current
ancestor and jumps to that ancestor's ancestor, so a chain of length L is
resolved in about log2(L) rounds.  Every round is a distributed join, and
the state is checkpointed to the shared checkpoint folder to cut lineage;
only a per-round row count returns to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import checkpoint_root


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers from every node to its root.

    ``parents`` has columns ``node`` and ``parent`` (NULL for a root); each
    node appears once and every non-NULL parent is a node.  Returns
    ``node``, ``root`` and ``depth`` (steps to the root, 0 for a root).
    Nodes whose path never ends (on or leading into a cycle) get NULL root
    and depth.
    """
    spark = parents.sparkSession
    checkpoint_root(spark)
    state = parents.select(
        "node",
        F.coalesce("parent", "node").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
    )
    is_root = parents.select(F.col("node").alias("anc"), F.col("parent").isNull().alias("final"))
    state = state.join(is_root, "anc").checkpoint()

    pending = state.where(~F.col("final")).count()
    while pending:
        hop = state.select(
            F.col("node").alias("anc"),
            F.col("anc").alias("next_anc"),
            F.col("dist").alias("next_dist"),
            F.col("final").alias("next_final"),
        )
        moved = state.where(~F.col("final")).join(hop, "anc").select(
            "node",
            F.col("next_anc").alias("anc"),
            (F.col("dist") + F.col("next_dist")).alias("dist"),
            F.col("next_final").alias("final"),
        )
        state = state.where(F.col("final")).unionByName(moved).checkpoint()
        still = state.where(~F.col("final")).count()
        if still == pending:
            break
        pending = still

    return state.select(
        "node",
        F.when(F.col("final"), F.col("anc")).alias("root"),
        F.when(F.col("final"), F.col("dist")).cast("int").alias("depth"),
    )
