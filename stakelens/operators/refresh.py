"""Incremental refresh of stored stakes after edge changes.

A stake can change only if one of its old or new walks uses a changed edge. The prefix of that walk
before the first changed edge exists in both graphs, so it is enough to traverse the new graph
upstream from the holders of the changed edges, including deleted edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stakelens.operators.graph import Graph
from stakelens.operators.skew import MAX_BROADCAST_IDS, repartition_by_size
from stakelens.operators.walks import (
    LEVELS_PER_PLAN,
    MAX_HOPS,
    validate_max_hops,
    compute_routes,
)
from stakelens.sources.scratch import materialize, store


def find_affected_holders(
    graph: Graph, changed_edges: DataFrame, max_hops: int
) -> DataFrame:
    """Return ``(id)`` for holders with a walk of up to ``max_hops`` ending in a changed edge."""
    direct_holders = changed_edges.selectExpr("srcid AS id")
    affected = direct_holders.distinct()
    for level in range(1, validate_max_hops(max_hops)):
        if level % LEVELS_PER_PLAN == 0:
            affected = materialize(affected)
        affected = direct_holders.union(
            graph.into(affected).edges.select("srcid")
        ).distinct()
    return affected


def refresh_routes(
    stored_routes: DataFrame,
    graph: Graph,
    changed_edges: DataFrame,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Update ``stored_routes`` for ``changed_edges`` so that they match ``compute_routes(graph)``.

    Routes are recomputed per branch, i.e. the rows sharing a holder and first-hop company. When a
    fund changes one holding, all its other branches are reused.
    """
    stale = changed_edges.select("srcid", "dstid")
    if validate_max_hops(max_hops) > 1:
        affected = find_affected_holders(graph, changed_edges, max_hops - 1)
        stale = stale.union(graph.into(affected).edges.select("srcid", "dstid"))
    branches = store(stale)
    # Use a hash join with a bounded build side per task to avoid sorting the stakes.
    if branches.size <= MAX_BROADCAST_IDS:
        stale = branches.rows.hint("broadcast")
    else:
        stale = repartition_by_size(
            branches.rows, ["srcid", "dstid"], graph.size + branches.size
        )
        stale = stale.hint("shuffle_hash")
    first_hop = Graph(
        graph.edges.join(stale, ["srcid", "dstid"], "semi"), part_of=graph
    )
    unchanged_routes = stored_routes.join(
        stale.toDF("id", "child"), ["id", "child"], "anti"
    )
    return unchanged_routes.unionByName(
        compute_routes(graph, max_hops=max_hops, first=first_hop)
    )
