"""Undirected shortest paths between requested parties through significant holdings.

Searching outwards from every request would expand a fund's holdings once for each request that
reaches it. Instead, one search runs from each of the largest hubs, which finds all paths through a
hub. The remaining paths are found by bidirectional search with the hubs excluded, always expanding
the side with fewer edges to follow. The shorter of the two results is used, so the choice of hubs
affects only the cost. A vertex of degree 1 can only be a path endpoint, so searches skip it unless
it appears in a request.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.operators.edges import explode_endpoints
from stakelens.operators.graph import Graph
from stakelens.operators.owners import SIGNIFICANT_RATIO
from stakelens.operators.skew import hot_key_join, grid_join
from stakelens.operators.walks import MAX_HOPS, validate_max_hops
from stakelens.sources.scratch import Stored, materialize, store

# A vertex must exceed this degree to count as a hub.
HUB_DEGREE = 100
# A search from a hub may visit every vertex, so the number of hubs is capped.
MAX_HUBS = 16

_PAIR = ["low", "high"]
_HAVE_MET = "from_low IS NOT NULL AND from_high IS NOT NULL"


def find_shortest_paths(
    edges: DataFrame,
    checks: DataFrame,
    min_ratio: float = SIGNIFICANT_RATIO,
    max_hops: int = MAX_HOPS,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return ``(check_id, hops, chain)``: a shortest path from ``left_id`` to ``right_id``.

    Holdings of at least ``min_ratio`` are traversed in either direction. Equal ids are 0 hops
    apart, even if absent from the graph. A request with a null id, or with no path within
    ``max_hops`` edges, gets nulls. Pairs are deduplicated regardless of order and searched once.
    """
    validate_max_hops(max_hops)
    left, right = F.col("left_id"), F.col("right_id")
    low = F.least(left, right).alias("low")
    high = F.greatest(left, right).alias("high")
    requests = store(checks.select("check_id", left, right, low, high))
    pairs = store(requests.rows.where(left != right).select(*_PAIR).distinct())
    graph, degrees = _build_search_graph(
        edges.where(F.col("ratio") >= min_ratio), pairs
    )

    top_degrees = [
        row.degree for row in degrees.orderBy(F.desc("degree")).take(MAX_HUBS + 1)
    ]
    cutoff = max([hub_degree, *top_degrees[MAX_HUBS:]])
    is_hub = F.col("degree") > cutoff
    paths = list(
        _search_bidirectionally(
            graph.where(~is_hub), degrees.where(~is_hub), pairs, max_hops
        )
    )
    if top_degrees and top_degrees[0] > cutoff:
        paths.append(
            _find_paths_via_hubs(graph, degrees.where(is_hub), pairs, max_hops)
        )

    shortest = (
        reduce(DataFrame.unionByName, paths)
        .groupBy(*_PAIR)
        .agg(_shortest_path_agg("chain"))
    )
    path = (
        F.when(left == right, F.array(left))
        .when(left < right, F.col("chain"))
        .otherwise(F.reverse("chain"))
    )
    return hot_key_join(requests, shortest, _PAIR, "check_id", "left").select(
        "check_id", (F.array_size(path) - 1).alias("hops"), path.alias("chain")
    )


def _build_search_graph(edges: DataFrame, pairs: Stored) -> tuple[Graph, DataFrame]:
    """Return the traversable edges in both directions, and ``(id, degree)`` for their vertices.

    Each edge carries its destination's ``degree``, plus ``from_party`` and ``to_party`` flags
    marking endpoints that appear in a request.
    """
    non_self_edges = edges.where(F.col("srcid") != F.col("dstid"))
    undirected = non_self_edges.select(
        F.least("srcid", "dstid"), F.greatest("srcid", "dstid")
    )
    undirected_graph = Graph(undirected.toDF("srcid", "dstid").distinct())
    parties = pairs.rows.select(F.explode(F.array(*_PAIR)), F.lit(True))
    eligible_vertices = materialize(
        explode_endpoints(undirected_graph.edges)
        .selectExpr("id", "false AS is_party")
        .union(parties)
        .groupBy("id")
        .agg(
            F.expr("count_if(NOT is_party) AS degree"),
            F.bool_or("is_party").alias("is_party"),
        )
        .where("degree > if(is_party, 0, 1)")
    )
    bidirectional_expr = """stack(2,
        srcid, dstid, dst_degree, src_is_party, dst_is_party,
        dstid, srcid, src_degree, dst_is_party, src_is_party
    ) AS (srcid, dstid, degree, from_party, to_party)"""
    graph = Graph(
        undirected_graph.join_on_both(eligible_vertices).selectExpr(bidirectional_expr)
    )
    undirected_graph.release()
    return graph, eligible_vertices.drop("is_party")


def _shortest_path_agg(name: str) -> Column:
    """Aggregate to the shortest non-null path, breaking ties by the smallest ids."""
    sort_key = F.when(F.col(name).isNotNull(), F.struct(F.array_size(name), name))
    return F.min(sort_key)[name].alias(name)


def _concat_half_paths() -> Column:
    """Combine both parties' paths to a shared vertex into one path from ``low`` to ``high``."""
    high_prefix = F.slice("from_high", 1, F.array_size("from_high") - 1)
    return F.concat("from_low", F.reverse(high_prefix)).alias("chain")


def _find_paths_via_hubs(
    graph: Graph, hubs: DataFrame, pairs: Stored, max_hops: int
) -> DataFrame:
    """Return ``(low, high, chain)``: paths through hubs, including each pair's shortest such path.

    A path is found from its highest-degree hub, so no search needs to visit a larger hub.
    """
    sources = hubs.selectExpr(
        "id AS hub", "degree AS hub_degree", "id", "array(id) AS chain"
    )
    visited = store(sources)
    for hops in range(1, max_hops + 1):
        frontier = visited.rows.where(F.array_size("chain") == hops)
        hop_graph = graph if hops < max_hops else graph.where(F.col("to_party"))
        extended = (
            hop_graph.join_on_holder(frontier.withColumnRenamed("id", "srcid"))
            .where(F.col("degree") <= F.col("hub_degree"))
            .selectExpr(
                "hub",
                "hub_degree",
                "dstid AS id",
                "array_prepend(chain, dstid) AS chain",
            )
        )
        grouped = visited.rows.unionByName(extended).groupBy("hub", "hub_degree", "id")
        previous, visited = visited, store(grouped.agg(_shortest_path_agg("chain")))
        previous.release()
    low_paths, high_paths = (
        visited.rows.selectExpr("hub", f"id AS {side}", f"chain AS from_{side}")
        for side in _PAIR
    )
    pairs_with_low_paths = hot_key_join(pairs, low_paths, ["low"], spread_by="high")
    return (
        grid_join(pairs_with_low_paths, high_paths, ["high", "hub"], scale=pairs)
        .select(*_PAIR, _concat_half_paths())
        .where(F.array_size("chain") <= max_hops + 1)
    )


def _search_bidirectionally(
    graph: Graph, degrees: DataFrame, pairs: Stored, max_hops: int
) -> Iterator[DataFrame]:
    """Yield ``(low, high, chain)`` for the pairs that are one hop apart, then two, and so on.

    The search state has one row per pair and vertex visited from either side.
    """
    parties = pairs.rows.withColumn("id", F.explode(F.array(*_PAIR)))
    path_exprs = [f"if(id = {side}, array(id), NULL) AS from_{side}" for side in _PAIR]
    parties_with_degree = grid_join(parties, degrees, ["id"], scale=pairs)
    visited = store(
        parties_with_degree.selectExpr("*", *path_exprs, "true AS is_frontier")
    )
    for hops in range(1, max_hops + 1):
        expanded = _expand_frontier(
            graph if hops > 1 else graph.where(F.col("from_party")), visited
        )
        visited = store(expanded if hops < max_hops else expanded.where(_HAVE_MET))
        yield visited.rows.where(_HAVE_MET).select(*_PAIR, _concat_half_paths())
        if not visited.size:
            return


def _expand_frontier(graph: Graph, visited: Stored) -> DataFrame:
    """Expand each search by one hop on its cheaper side, and drop finished searches.

    A search is finished once its two frontiers meet or either one is empty.
    """
    low_cost, high_cost = (
        f"sum(degree) FILTER (WHERE is_frontier AND from_{side} IS NOT NULL)"
        for side in _PAIR
    )
    expand_low = F.expr(f"if(bool_or({_HAVE_MET}), NULL, {low_cost} <= {high_cost})")
    directions = (
        visited.rows.groupBy(*_PAIR).agg(expand_low.alias("low_moves")).dropna()
    )
    active = hot_key_join(visited, directions, _PAIR, spread_by="id")
    should_expand = F.col("is_frontier") & (
        F.col("low_moves") == F.col("from_low").isNotNull()
    )
    frontier = active.where(should_expand).selectExpr(
        *_PAIR, "id AS srcid", "from_low", "from_high"
    )
    path_exprs = [f"array_append(from_{side}, dstid) AS from_{side}" for side in _PAIR]
    extended = (
        graph.multiply(frontier, ["srcid"])
        .where("degree > 1 OR dstid IN (low, high)")
        .selectExpr(*_PAIR, "dstid AS id", "degree", *path_exprs, "true AS is_frontier")
    )
    # The sides can meet only at their frontiers, so other visited vertices do not need paths.
    is_deferred = F.col("is_frontier") & ~should_expand
    deferred_paths = [
        F.when(is_deferred, F.col(f"from_{side}")).alias(f"from_{side}")
        for side in _PAIR
    ]
    existing = active.select(
        *_PAIR, "id", "degree", *deferred_paths, is_deferred.alias("is_frontier")
    )
    is_frontier = F.bool_and("is_frontier").alias("is_frontier")
    return (
        existing.unionByName(extended)
        .groupBy(*_PAIR, "id", "degree")
        .agg(
            _shortest_path_agg("from_low"), _shortest_path_agg("from_high"), is_frontier
        )
    )
