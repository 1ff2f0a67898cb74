"""Cycle detection and circular ownership: companies that indirectly hold their own shares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratios import is_finite, multiply_ratios
from stakelens.operators.edges import explode_endpoints
from stakelens.operators.graph import Graph, Subgraph
from stakelens.operators.skew import semi_join
from stakelens.operators.walks import MAX_HOPS, validate_max_hops, compute_stakes
from stakelens.sources.scratch import materialize, store

# Keep trimming while each pass retains less than this fraction of the edges.
_TRIM_THRESHOLD = 0.5
_EMPTY_ID_ARRAY = "CAST(array() AS array<bigint>)"


def trim_to_cyclic_core(graph: Graph) -> Graph:
    """Trim the graph to a smaller one that preserves every cycle.

    An id without incoming or without outgoing edges cannot be on a cycle. Such ids are removed
    iteratively, for as long as each pass shrinks the graph substantially.
    """
    core = graph
    while True:
        has_in_and_out_edges = F.bool_or("is_holder") & ~F.bool_and("is_holder")
        internal_ids = (
            explode_endpoints(core.edges)
            .groupBy("id")
            .agg(has_in_and_out_edges.alias("kept"))
            .where("kept")
        )
        previous = core
        core = Graph(core.join_on_both(internal_ids.select("id")))
        if previous is not graph:
            previous.release()
        if not 0 < core.size < _TRIM_THRESHOLD * previous.size:
            return core


def compute_self_ownership(
    graph: Graph, companies: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Compute each company's stake in itself.

    Returns ``(company, ratio, shortest_loop, circular_capital)``.

    A closed walk is split at the first visit to its highest-degree id. Both parts are searched from
    that id, which avoids pairing the many neighbours of a hub with one another.
    """
    ranked = _rank_by_degree(trim_to_cyclic_core(graph))
    walks_from_top = _find_rank_bounded_walks(
        ranked, validate_max_hops(max_hops), leaving=True
    )
    walks_to_top = _find_rank_bounded_walks(
        ranked, max_hops - 1, leaving=False
    ).selectExpr("top", "company", "hops AS hops_there", "product AS product_there")
    closed_walks = (
        walks_from_top.join(walks_to_top, ["top", "company"], "left")
        .where("hops_there IS NOT NULL OR company = top.id")
        .selectExpr(
            "company",
            "hops + coalesce(hops_there, 0) AS hops",
            "product * coalesce(product_there, 1) AS product",
        )
    )
    companies_with_capital = companies.where(is_finite(F.col("capital")))
    return (
        closed_walks.where(F.col("hops") <= max_hops)
        .groupBy("company")
        .agg(F.sum("product").alias("ratio"), F.min("hops").alias("shortest_loop"))
        .join(
            companies_with_capital.selectExpr("company_id AS company", "capital"),
            "company",
            "left",
        )
        .withColumn(
            "circular_capital", multiply_ratios(F.col("ratio"), F.col("capital"))
        )
        .drop("capital")
    )


def _rank_by_degree(graph: Graph) -> Graph:
    """Add ``src_rank`` and ``dst_rank`` to the edges, ordering endpoints by degree, then id."""
    rank = F.struct(F.count(F.lit(1)).alias("degree"), "id").alias("rank")
    return Graph(
        graph.join_on_both(explode_endpoints(graph.edges).groupBy("id").agg(rank))
    )


def _find_rank_bounded_walks(ranked: Graph, max_hops: int, leaving: bool) -> DataFrame:
    """Find walks on which no id ranks higher than the ``top`` endpoint.

    Returns ``(top, company, hops, product)``.

    If ``leaving`` is true, walks start at ``top`` and may revisit it. Otherwise they end at their
    first visit to ``top``.
    """
    if leaving:
        from_side = "src"
        to_side = "dst"
        rank_filter = "dst_rank <= top"
    else:
        from_side = "dst"
        to_side = "src"
        rank_filter = "src_rank < top"
    walks = one_hop_walks = (
        ranked.edges.withColumnRenamed(f"{from_side}_rank", "top")
        .where(rank_filter)
        .selectExpr("top", f"{to_side}id AS company", "1 AS hops", "ratio AS product")
    )
    for _ in range(max_hops - 1):
        walks = (
            ranked.multiply(
                walks.withColumnRenamed("company", f"{from_side}id"), [f"{from_side}id"]
            )
            .where(rank_filter)
            .groupBy(
                "top",
                F.col(f"{to_side}id").alias("company"),
                F.expr("hops + 1 AS hops"),
            )
            .agg(F.expr("sum(product * ratio) AS product"))
            .unionByName(one_hop_walks)
        )
    return walks


def find_cycles(edges: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Return one ``(ring, hops, ratio)`` row per simple cycle of 2 to ``max_hops`` companies.

    A cycle is searched only from its highest-degree member and through lower-ranked ones. This
    finds each cycle exactly once and avoids the fan-out of extending paths through a hub.
    """
    if max_hops < 2:
        raise ValueError("a ring has at least two edges")
    ranked = _rank_by_degree(
        trim_to_cyclic_core(Graph(edges.where(F.col("srcid") != F.col("dstid"))))
    )
    paths = ranked.edges.where(F.col("dst_rank") < F.col("src_rank")).select(
        F.col("src_rank").alias("start"),
        F.col("dstid").alias("srcid"),
        F.array("srcid", "dstid").alias("ids"),
        F.col("ratio").alias("product"),
    )
    paths_by_length = [paths]
    for _ in range(max_hops - 2):
        paths = materialize(
            ranked.multiply(paths, ["srcid"])
            .where(
                (F.col("dst_rank") < F.col("start"))
                & ~F.array_contains("ids", F.col("dstid"))
            )
            .select(
                "start",
                F.col("dstid").alias("srcid"),
                F.concat("ids", F.array("dstid")).alias("ids"),
                (F.col("product") * F.col("ratio")).alias("product"),
            )
        )
        paths_by_length.append(paths)
    candidate_cycles = reduce(DataFrame.unionByName, paths_by_length).withColumn(
        "dstid", F.col("start.id")
    )
    min_id_position = F.array_position("ids", F.array_min("ids")).cast("int")
    rotated_ids = F.slice(F.concat("ids", "ids"), min_id_position, F.size("ids"))
    return candidate_cycles.join(ranked.edges, ["srcid", "dstid"]).select(
        F.array_join(rotated_ids.cast("array<string>"), ">").alias("ring"),
        F.size("ids").alias("hops"),
        multiply_ratios(F.col("product"), F.col("ratio")).alias("ratio"),
    )


def compute_cycle_free_stakes(graph: Graph, max_hops: int = MAX_HOPS) -> DataFrame:
    """Compute stakes over simple paths (no repeated ids) and over all walks.

    Returns ``(id, company, paths, path_ratio, walk_ratio)``.

    Distinguishing paths from walks requires the visited ids, and tracking them all would take one
    row per walk. A walk can only revisit an id along edges on a short cycle, so visited ids are
    tracked only along those edges. Elsewhere, walks are aggregated as usual.
    """
    cycle_edges = materialize(
        _find_short_cycle_edges(graph.inner, validate_max_hops(max_hops))
    )
    flagged_inner = _flag_cycle_edges(graph.inner, cycle_edges).stored()
    zero_hop_walks = materialize(graph.companies()).selectExpr(
        "id",
        "id AS company",
        f"{_EMPTY_ID_ARRAY} AS visited",
        "1L AS paths",
        "1D AS path_ratio",
        "1D AS walk_ratio",
    )
    downstream_walks = zero_hop_walks
    for _ in range(max_hops - 1):
        extended_walks = _prepend_edge(flagged_inner, downstream_walks)
        downstream_walks = _sum_walks(
            extended_walks.unionByName(zero_hop_walks), "id", "company", "visited"
        )
    # Non-cycle edges, the vast majority, join rows that are already aggregated over `visited`.
    tracked_walks = materialize(downstream_walks).selectExpr("*", "true AS on_loop")
    aggregated_walks = _sum_walks(tracked_walks, "id", "company").selectExpr(
        "*", f"{_EMPTY_ID_ARRAY} AS visited", "false AS on_loop"
    )
    cycle_walks = semi_join(
        tracked_walks, store(cycle_edges.selectExpr("dstid AS id").distinct())
    )
    flagged_graph = _flag_cycle_edges(graph, cycle_edges).stored()
    walks = _prepend_edge(
        flagged_graph, cycle_walks.unionByName(aggregated_walks), "on_loop"
    )
    return _sum_walks(walks.where("id <> company"), "id", "company")


def _prepend_edge(
    flagged_graph: Graph, walks: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Prepend an edge to each walk. A path stays simple unless it contains the edge's holder."""
    return (
        flagged_graph.multiply(
            walks.withColumnRenamed("id", "dstid"), ["dstid", *extra_join_keys]
        )
        .withColumn("visited", F.sort_array(F.array_append("visited", F.col("dstid"))))
        .withColumn(
            "is_path", F.expr("paths > 0 AND NOT array_contains(visited, srcid)")
        )
        .selectExpr(
            "srcid AS id",
            "company",
            f"if(is_path AND on_loop, visited, {_EMPTY_ID_ARRAY}) AS visited",
            "if(is_path, paths, 0) AS paths",
            "if(is_path, ratio * path_ratio, 0) AS path_ratio",
            "ratio * walk_ratio AS walk_ratio",
        )
    )


def _sum_walks(walks: DataFrame, *keys: str) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("paths", "path_ratio", "walk_ratio")]
    return walks.groupBy(*keys).agg(*totals)


def _find_short_cycle_edges(graph: Graph, max_hops: int) -> DataFrame:
    """Return ``(srcid, dstid)`` for every edge on a cycle of at most ``max_hops`` edges."""
    core = trim_to_cyclic_core(graph)
    reverse_reachable = compute_stakes(core, (), max(max_hops - 1, 1)).selectExpr(
        "company AS srcid", "id AS dstid"
    )
    return reverse_reachable.join(core.edges, ["srcid", "dstid"], "semi")


def _flag_cycle_edges(graph: Graph, cycle_edges: DataFrame) -> Subgraph:
    """Add an ``on_loop`` flag that is true for the edges in ``cycle_edges``."""
    flags = cycle_edges.selectExpr("*", "true AS on_loop")
    flagged_edges = graph.edges.join(flags, ["srcid", "dstid"], "left")
    return Subgraph(graph, flagged_edges.fillna({"on_loop": False}))
