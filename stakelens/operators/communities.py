"""Community detection: densely connected parts of the ownership graph, majority-held or not.

Uses affinity clustering (Bateni et al., 2017) on undirected edges weighted by ratio: in each
iteration, every community merges with its closest neighbour, until no merges remain. Two
thresholds prevent this from chaining the whole graph together. Unlike modularity, neither depends
on the size of the graph, so communities do not coarsen as the register grows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratios import clamp
from stakelens.operators.components import resolve_final_labels, label_by_min_id
from stakelens.operators.control import resolve_roots
from stakelens.operators.edges import explode_endpoints
from stakelens.operators.graph import Graph
from stakelens.operators.skew import hot_key_join
from stakelens.sources.scratch import Stored, materialize, store

# Minimum edge weight per pair of members for two communities to merge. Prevents a listed company
# from absorbing its small shareholders.
MIN_DENSITY = 0.002
# The edge must also carry this fraction of the total weight of one of the two communities.
# Prevents a single holding from merging two communities that are each densely connected.
MIN_SHARE = 0.1
# An undisclosed ratio is stored as 0 but still counts as an edge, with this weight.
UNDISCLOSED_EDGE_WEIGHT = 0.01
# Weights are scaled to integer millionths, so their sums do not depend on the order of addition.
_WEIGHT_SCALE = 1_000_000


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return ``(id, community, members, inside_share)`` for every id.

    Each community is connected and labelled by its smallest id. ``inside_share`` is the fraction
    of an id's edge weight that stays within its community.
    """
    ratio = F.col("ratio")
    weight = F.rint(
        F.when(ratio == 0, UNDISCLOSED_EDGE_WEIGHT).otherwise(clamp(ratio))
        * _WEIGHT_SCALE
    ).cast("long")
    graph = Graph(edges.select("srcid", "dstid", weight.alias("tie")))
    strengths = (
        explode_endpoints(graph.edges, "tie")
        .groupBy("id")
        .agg(F.sum("tie").alias("strength"))
    )
    community_graph = _build_community_graph(graph.edges, "srcid", "dstid")
    communities = materialize(strengths.selectExpr("*", "1L AS members"))
    initial_labels = communities.selectExpr("id", "id AS label")
    merges = []
    while True:
        targets = store(
            _select_merge_targets(communities, community_graph), made=F.count("parent")
        )
        if not targets.metrics["made"]:
            break
        if merges:
            communities = communities.join(targets.rows, "id", "semi")
        merges.append(
            _merge_communities(
                communities, replace(targets, rows=targets.rows.dropna())
            )
        )
        labels = merges[-1].rows
        communities = labels.groupBy(F.col("label").alias("id")).agg(
            F.sum("strength").alias("strength"), F.sum("members").alias("members")
        )
        previous = community_graph
        community_graph = _build_community_graph(
            community_graph.join_on_both(labels), "src_label", "dst_label"
        )
        previous.release()
    assignments = materialize(
        label_by_min_id(
            resolve_final_labels(merges) if merges else initial_labels, "community"
        )
    )
    return assignments.join(
        _compute_internal_weight_shares(graph, assignments.select("id", "community")),
        "id",
    )


def _build_community_graph(edges: DataFrame, src_col: str, dst_col: str) -> Graph:
    """Build the undirected graph of summed edge weights between the communities in two columns."""
    return Graph(
        edges.where((F.col(src_col) != F.col(dst_col)) & (F.col("tie") > 0))
        .groupBy(
            F.least(src_col, dst_col).alias("srcid"),
            F.greatest(src_col, dst_col).alias("dstid"),
        )
        .agg(F.sum("tie").alias("tie"))
    )


def _merge_communities(communities: DataFrame, targets: Stored) -> Stored:
    """Return ``(id, strength, members, label)``, where ``label`` is the merged community."""
    # Closeness strictly orders all edges, so the only cycles are pairs that select each other.
    # The one with the smaller id drops its link and becomes the root of the merged community.
    parent_targets = targets.rows.selectExpr("id AS parent", "parent AS returned")
    links = hot_key_join(targets, parent_targets, ["parent"], spread_by="id")
    forest = links.where("returned <> id OR id > parent")
    roots = resolve_roots(forest.withColumn("ratio", F.lit(1.0)))
    merged = communities.join(roots.select("id", "top"), "id", "left")
    return store(
        merged.selectExpr("id", "strength", "members", "coalesce(top, id) AS label")
    )


def _select_merge_targets(communities: DataFrame, community_graph: Graph) -> DataFrame:
    """Return ``(id, parent)``: each community's closest neighbour that meets both thresholds.

    Closeness is the product of the edge's shares of its two endpoints' strengths. A community with
    dense edges but none meeting ``MIN_SHARE`` has a null parent. One with no dense edge has no row
    and is final: its edge to merged neighbours is never denser than that to the densest of them.
    """
    weight = F.col("tie").cast("double")
    is_dense = (
        weight / F.col("src_members") / F.col("dst_members")
        >= MIN_DENSITY * _WEIGHT_SCALE
    )
    meets_min_share = weight >= MIN_SHARE * F.least("src_strength", "dst_strength")
    mutual_share = (weight / F.col("src_strength")) * (weight / F.col("dst_strength"))
    dense_edges = (
        community_graph.where(weight >= MIN_DENSITY * _WEIGHT_SCALE)
        .join_on_both(communities)
        .where(is_dense)
        .withColumn("closeness", F.when(meets_min_share, mutual_share))
    )
    closest = F.max(
        F.when(F.col("closeness").isNotNull(), F.struct("closeness", "other"))
    )
    return (
        explode_endpoints(dense_edges, "closeness")
        .groupBy("id")
        .agg(closest["other"].alias("parent"))
    )


def _compute_internal_weight_shares(graph: Graph, communities: DataFrame) -> DataFrame:
    """Return ``(id, inside_share)``; the share is 0 for an id whose total edge weight is 0."""
    weighted_edges = graph.join_on_both(communities).selectExpr(
        "srcid", "dstid", "tie", "if(src_community = dst_community, tie, 0) AS inside"
    )
    share = F.coalesce(F.try_divide(F.sum("inside"), F.sum("tie")), F.lit(0.0))
    return (
        explode_endpoints(weighted_edges, "tie", "inside")
        .groupBy("id")
        .agg(share.alias("inside_share"))
    )
