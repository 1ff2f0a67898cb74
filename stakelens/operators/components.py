"""Weakly and strongly connected components.

A component may span most of the graph, so it is computed with one label per id and never collected
in a single task. Randomness comes from hashing ids, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.operators.closure import try_compute_distances
from stakelens.operators.edges import explode_endpoints
from stakelens.operators.graph import Graph
from stakelens.operators.loops import trim_to_cyclic_core
from stakelens.operators.skew import HotKeys, hot_key_join
from stakelens.sources.scratch import Stored, materialize, store

# Reuse each seed for this many iterations, so a hub with a low hash absorbs all its neighbours.
_PASSES_PER_DRAW = 3
# Derive groups from the transitive closure only if that takes at most this many rows per edge.
_PAIRS_PER_EDGE = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, members)``, labelling each component by its smallest id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every id merges into whichever
    of itself and its neighbours has the lowest random priority. The graph shrinks by a constant
    factor per seed, regardless of chain length.
    """
    graph = Graph(edges.select("srcid", "dstid"))
    merges = []
    for iteration in count():
        seed = iteration // _PASSES_PER_DRAW
        neighbour = F.min_by("other", _random_priority(F.col("other"), seed))
        label = F.when(
            _random_priority(neighbour, seed) < _random_priority(F.col("id"), seed),
            neighbour,
        )
        labels = (
            explode_endpoints(graph.edges)
            .groupBy("id")
            .agg(label.otherwise(F.col("id")).alias("label"))
        )
        merges.append(store(labels))
        contracted_edges = (
            graph.join_on_both(merges[-1].rows)
            .where(F.col("src_label") != F.col("dst_label"))
            .select(
                F.least("src_label", "dst_label"), F.greatest("src_label", "dst_label")
            )
        )
        previous = graph
        graph = Graph(contracted_edges.toDF("srcid", "dstid").distinct())
        previous.release()
        if not graph.size:
            break
    return label_by_min_id(resolve_final_labels(merges), "component")


def resolve_final_labels(merges: Sequence[Stored]) -> DataFrame:
    """Compose successive ``(id, label)`` mappings, each relabelling the previous one's labels.

    A label that is missing from the next mapping is final.
    """
    labels = merges[-1].rows.select("id", "label")
    for mapping in reversed(merges[:-1]):
        next_labels = labels.toDF("label", "later")
        labels = hot_key_join(mapping, next_labels, ["label"], "id", "left").select(
            "id", F.coalesce("later", "label").alias("label")
        )
    return labels


def label_by_min_id(labels: DataFrame, name: str) -> DataFrame:
    """Replace ``label`` with its group's smallest id, as ``name``, and add a ``members`` count."""
    stored = store(labels)
    label_stats = stored.rows.groupBy("label").agg(
        F.min("id").alias(name), F.count(F.lit(1)).alias("members")
    )
    return hot_key_join(stored, label_stats, ["label"], spread_by="id").drop("label")


def find_cross_holding_groups(edges: DataFrame) -> DataFrame:
    """Return ``(company, group_id, members, inside_ratio)`` for mutually reachable companies.

    Each group is a strongly connected component (SCC). An edge lies inside one if its source is
    reachable from its destination. When cycles are small, as most are, the reachable pairs can be
    enumerated directly. Otherwise the graph is first split by label propagation, which extracts
    the large groups at a cost that scales with the number of edges.
    """
    graph = Graph(edges.where(F.col("srcid") != F.col("dstid")))
    max_pairs = _PAIRS_PER_EDGE * graph.size
    graph, results = trim_to_cyclic_core(graph), []
    while (reachable_pairs := try_compute_distances(graph, max_pairs)) is None:
        members, remaining = _split_by_reachability_labels(graph, seed=len(results))
        results.append(members)
        graph = trim_to_cyclic_core(remaining)
    results.append(_label_by_mutual_reachability(graph, reachable_pairs))
    groups = label_by_min_id(reduce(DataFrame.unionByName, results), "group_id")
    return groups.selectExpr("id AS company", "group_id", "members", "inside_ratio")


def _label_by_mutual_reachability(
    graph: Graph, reachable_pairs: DataFrame
) -> DataFrame:
    """Return ``(id, label, inside_ratio)`` for all SCC members, given the transitive closure."""
    edge_keys = ["srcid", "dstid"]
    forward = reachable_pairs.selectExpr("id AS srcid", "company AS dstid")
    backward = reachable_pairs.selectExpr("company AS srcid", "id AS dstid")
    return (
        forward.join(backward, edge_keys, "semi")
        .join(graph.edges, edge_keys, "left")
        .groupBy(F.col("dstid").alias("id"))
        .agg(
            F.min(F.least(*edge_keys)).alias("label"),
            F.sum("ratio").alias("inside_ratio"),
        )
    )


def _split_by_reachability_labels(graph: Graph, seed: int) -> tuple[DataFrame, Graph]:
    """Return ``(id, label, inside_ratio)`` for some complete SCCs, and a graph with the others.

    Every id is labelled with its lowest-priority descendant and its lowest-priority ancestor.
    Where both labels are the same id, that id's entire SCC has been found. Members of one SCC
    share both labels, so every edge between differing labels is dropped.
    """
    same_label_edges = materialize(
        graph.join_on_both(_propagate_min_labels(graph, seed))
        .where("src_below = dst_below AND src_above = dst_above")
        .withColumn("found", F.col("src_below") == F.col("src_above"))
        .selectExpr("srcid", "dstid", "ratio", "src_below AS label", "found")
    )
    members = (
        same_label_edges.where("found")
        .groupBy(F.col("dstid").alias("id"), "label")
        .agg(F.sum("ratio").alias("inside_ratio"))
    )
    return members, Graph(
        same_label_edges.where("NOT found").select("srcid", "dstid", "ratio")
    )


def _random_priority(ids: Column, seed: int) -> Column:
    """Hash ids into a seeded random order. Hashing one long is injective, so there are no ties."""
    return F.xxhash64(F.lit(str(seed)), ids)


def _propagate_min_labels(graph: Graph, seed: int) -> DataFrame:
    """Return ``(id, below, above)``: the lowest-priority descendant and ancestor, including self.

    Each id takes the lowest of its own label, its neighbours' labels and its label's label. The
    last of these (pointer jumping) speeds up propagation along long chains.
    """
    adjacency = store(
        explode_endpoints(graph.edges).withColumnRenamed("is_holder", "down")
    )
    min_label = F.min_by("label", _random_priority(F.col("label"), seed)).alias("label")
    candidates = adjacency.rows.selectExpr(
        "id", "down", "explode(array(id, other)) AS label"
    )
    labels = store(
        candidates.groupBy("id", "down").agg(min_label), changed=F.count(F.lit(1))
    )
    hot_keys = HotKeys.of(adjacency, ["other", "down"], spread_by="id")
    while labels.metrics["changed"]:
        label_lookup = labels.rows.selectExpr("id AS other", "down", "label AS offer")
        shortcut_labels = hot_key_join(
            labels,
            label_lookup.withColumnRenamed("other", "label"),
            ["label", "down"],
            spread_by="id",
        )
        candidates = [
            source.selectExpr("id", "down", "offer AS label", "NULL AS before")
            for source in (hot_keys.join(adjacency.rows, label_lookup), shortcut_labels)
        ]
        current_labels = labels.rows.selectExpr(
            "id", "down", "label", "label AS before"
        )
        updated_labels = (
            reduce(DataFrame.unionByName, candidates, current_labels)
            .groupBy("id", "down")
            .agg(min_label, F.max("before").alias("before"))
        )
        previous = labels
        labels = store(
            updated_labels, changed=F.count_if(F.col("label") != F.col("before"))
        )
        previous.release()
    adjacency.release()
    return labels.rows.groupBy("id").agg(
        F.max(F.when(F.col("down"), F.col("label"))).alias("below"),
        F.max(F.when(~F.col("down"), F.col("label"))).alias("above"),
    )
