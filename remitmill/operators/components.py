"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n nodes
converges in about log n iterations, and the number of edges never grows. Each step is a per-node minimum and a join,
so the neighbours of a high-degree node are never collected.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmill.operators.relational import skew_safe_join
from remitmill.sinks.run_folder import RunFolder


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return skew_safe_join(edges, grandparents, ["parent"], "left").select(
        "node",
        F.coalesce("lowest", "parent").alias("parent"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that one."""
    is_non_min_parent = F.col("parent") != F.col("lowest")
    return skew_safe_join(edges, _min_parents(edges), ["node"]).select(
        F.when(is_non_min_parent, F.col("parent"))
        .otherwise(F.col("node"))
        .alias("node"),
        F.col("lowest").alias("parent"),
        (F.col("moved") | is_non_min_parent).alias("moved"),
    )


def find_component_roots(edges: DataFrame, folder: RunFolder) -> DataFrame:
    """Map each non-root ``node`` to its component's minimum node as ``parent``. Edges must satisfy ``node > parent``.

    Each iteration is checkpointed to truncate the lineage and let the job recover from executor loss.
    """
    edges = folder.save("edges", edges)
    for iteration in itertools.count(1):
        updated_edges = (
            _small_star(_large_star(edges))
            .groupBy("node", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        saved_edges, has_changes = folder.save_and_check(
            f"pass_{iteration}", updated_edges, F.col("moved")
        )
        edges = saved_edges.drop("moved")
        if not has_changes:
            return edges


def label_components(
    nodes: DataFrame, edges: DataFrame, folder: RunFolder
) -> DataFrame:
    """Return ``node, group_id, group_size`` for each of the distinct nodes. A group's ID is its minimum node."""
    roots = find_component_roots(edges, folder).withColumnRenamed("parent", "group_id")
    sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    labelled = nodes.join(roots, "node", "left").withColumn(
        "group_id", F.coalesce("group_id", "node")
    )
    return skew_safe_join(labelled, sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )
