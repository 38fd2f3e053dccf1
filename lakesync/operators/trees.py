"""Issue trees: top ancestor of every issue by following parent links.

Parent chains are resolved by pointer doubling: each round joins every issue's current
ancestor pointer with that ancestor's own pointer, so a chain of length d is resolved in about
log2(d) rounds of one shuffle join each, whatever the shape of the forest. Lineage is cut every
round with a reliable checkpoint (in the session's checkpoint folder), so a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.session import shared_dir


def resolve_roots(edges: DataFrame) -> DataFrame:
    """``issue_key, root_key, depth`` from ``issue_key, parent_key`` (one row per key).

    The root is the first key on the chain with no parent, or a parent key without a row of its
    own. Keys whose chain runs into a cycle get null root and depth.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    keys = edges.select("issue_key")
    dangling = (
        edges.select(F.col("parent_key").alias("issue_key"))
        .where(F.col("issue_key").isNotNull())
        .distinct()
        .join(keys, "issue_key", "left_anti")
        .select("issue_key", F.lit(None).cast("string").alias("parent_key"), F.lit(False).alias("real"))
    )
    nodes = edges.select("issue_key", "parent_key", F.lit(True).alias("real")).unionByName(dangling)
    has_parent = F.col("parent_key").isNotNull()
    state = nodes.select(
        "issue_key",
        "real",
        F.coalesce("parent_key", "issue_key").alias("anc"),
        F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        (~has_parent).alias("done"),
    ).checkpoint()
    pending = state.where(~F.col("done")).count()
    while pending:
        ahead = state.select(
            F.col("issue_key").alias("a_key"),
            F.col("anc").alias("a_anc"),
            F.col("dist").alias("a_dist"),
            F.col("done").alias("a_done"),
        )
        stepped = state.join(ahead, state["anc"] == ahead["a_key"], "left")
        state = stepped.select(
            "issue_key",
            "real",
            F.when(F.col("done"), F.col("anc")).otherwise(F.col("a_anc")).alias("anc"),
            F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("a_dist")).alias("dist"),
            (F.col("done") | F.col("a_done")).alias("done"),
        ).checkpoint()
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    return state.where("real").select(
        "issue_key",
        F.when(F.col("done"), F.col("anc")).alias("root_key"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )
