"""Group near duplicates into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.tables import join_lookup, stage
from stakelens.operators.components import connected_components


def propagate_component_min(
    nodes_df: DataFrame, key_col: str, value_col: str, edges_df: DataFrame
) -> DataFrame:
    """Replace each node's ``value_col`` with the minimum over its connected component.

    ``key_col`` must be a unique long column. ``edges_df`` holds ``(srcid, dstid)`` pairs of keys.
    """
    components_df = connected_components(edges_df).select(
        F.col("id").alias(key_col), "component"
    )
    members_df = stage(
        nodes_df.join(components_df, key_col, "left").withColumn(
            "component", F.coalesce("component", key_col)
        ),
    ).rows
    stats_df = members_df.groupBy("component").agg(
        F.min(value_col).alias("least"), F.count("*").alias("n")
    )
    component_mins = stage(stats_df.where(F.col("n") > 1).drop("n"))
    return (
        join_lookup(members_df, component_mins, ["component"])
        .withColumn(value_col, F.coalesce("least", value_col))
        .select(*nodes_df.columns)
    )


def find_local_roots(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest key in each key's component, using union-find within a single task.

    ``left`` and ``right`` hold the edge endpoints as indices into ``keys``.
    """
    order = np.argsort(keys)
    rank = np.argsort(order)
    parent = np.arange(len(keys))
    left = rank[left]
    right = rank[right]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return keys[order][parent[rank]]
