"""Compute look-through stakes by aggregating over all walks of up to ``max_hops`` edges.

With ``W`` the matrix of direct ratios, five-hop stakes are ``W + W^2 + ... + W^5``. They are
evaluated as ``W (I + W (I + ...))``: one join and one aggregation per level. Walks with the same
endpoints are merged at every level, so the cost scales with the number of connected pairs rather
than the far larger number of walks. All levels but the outermost run on :attr:`Graph.inner`, so a
company's downstream stakes are computed once and then scaled for each of its holders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratios import meets_threshold
from stakelens.operators.graph import Graph
from stakelens.operators.skew import repartition_by_size
from stakelens.sources.scratch import Stored, materialize

MAX_HOPS = 5
# Deep traversals materialize intermediate results after this many levels to keep query plans small.
LEVELS_PER_PLAN = 4
# If the starting edges are less than this fraction of all edges, traverse forward from them
# instead of processing the whole graph.
_SELECTIVE_SHARE = 0.25
# Estimated walks per starting edge, used to size partitions when merging walks.
_WALKS_PER_EDGE = 4
# Safety factor on stake bounds, large enough to cover floating-point summation error.
_ROUNDING_MARGIN = 1 + 1e-6


@dataclass(frozen=True)
class Measure:
    """A metric computed over walks, such as the stake or the shortest length, defined in SQL.

    ``of_edge`` is its value for a single edge and ``of_no_edge`` its value for a zero-length walk.
    ``along`` combines two consecutive segments of a walk, ``{head}`` and ``{rest}``. ``across``
    names the aggregate function applied to walks with the same endpoints; if it is ``None``, the
    measure is used as a grouping key instead.
    """

    name: str
    of_edge: str
    of_no_edge: str
    along: str
    across: str | None

    def of_both(self, head: str, rest: str) -> str:
        """Return the SQL expression that combines the values of two consecutive walk segments."""
        return self.along.format(head=head, rest=rest)


# Adding zero normalizes -0.0 (zero times a negative ratio) to 0.0.
STAKE = Measure("ratio", "ratio", "1D", "{head} * {rest} + 0D", "sum")
# The length of the shortest walk.
MIN_HOPS = Measure("min_hops", "1", "0", "{head} + {rest}", "min")
# Groups walks by length.
HOPS = Measure("hops", "1", "0", "{head} + {rest}", None)
# The number of walks.
WALKS = Measure("walks", "1L", "1L", "{head} * {rest}", "sum")
# The ratio of the direct edge between the endpoints, if there is one.
DIRECT_RATIO = Measure("direct_ratio", "ratio", "NULL", "NULL", "max")
# The ratio of a walk's first edge.
FIRST_RATIO = Measure("first_ratio", "ratio", "1D", "{head}", "max")


def stake_by(column: str) -> Measure:
    """Return a stake measure for another ratio column; null if every walk has a null ratio."""
    return replace(STAKE, name=column, of_edge=column)


def validate_max_hops(max_hops: int) -> int:
    """Return ``max_hops`` unchanged, or raise ``ValueError`` if it is not a positive integer."""
    if not isinstance(max_hops, int) or max_hops < 1:
        raise ValueError(
            f"the depth must be a whole number of at least 1, got {max_hops!r}"
        )
    return max_hops


def compute_stakes(
    graph: Graph,
    measures: Sequence[Measure] = (STAKE,),
    max_hops: int = MAX_HOPS,
    first: Graph | None = None,
    keep: Column | None = None,
    into: DataFrame | None = None,
) -> DataFrame:
    """Aggregate all walks of 1 to ``max_hops`` edges into ``(id, company, *measures)``.

    ``first`` is the subgraph of allowed starting edges, such as ``graph.held_by(persons)``. If it
    is materialized and small, only the part of the graph reachable from it is processed. ``keep``
    is a filter condition applied after every level. ``into`` contains the distinct ``id`` of each
    target company; walks that end elsewhere are dropped before they are propagated to the
    holders.
    """
    first = first or graph
    downstream_df = None
    if validate_max_hops(max_hops) > 1:
        downstream_df = _compute_downstream_walks(
            graph, first, measures, range(1, max_hops), keep, into
        )
    return _expand_outermost_level(first, downstream_df, measures, keep, into)


def compute_threshold_stakes(
    graph: Graph,
    threshold: float,
    measures: Sequence[Measure] = (STAKE,),
    max_hops: int = MAX_HOPS,
    first: Graph | None = None,
    into: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of :func:`compute_stakes` where any stake measure meets the threshold.

    Only the holders from :func:`find_candidate_holders` are expanded, which avoids joining the
    small holders of a listed company to all of its holdings.
    """
    first, downstream_df = first or graph, None
    stake_measures = [measure for measure in measures if measure.along == STAKE.along]
    if validate_max_hops(max_hops) > 1:
        downstream_df = materialize(
            _compute_downstream_walks(
                graph, first, measures, range(1, max_hops), into=into
            )
        )
        first = first.held_by(
            find_candidate_holders(first, downstream_df, threshold, stake_measures)
        ).stored()
    max_stake = _greatest([F.col(measure.name) for measure in stake_measures])
    return _expand_outermost_level(
        first, downstream_df, measures, meets_threshold(max_stake, threshold), into
    )


def find_candidate_holders(
    graph: Graph,
    downstream_df: DataFrame,
    threshold: float,
    stake_measures: Sequence[Measure] = (STAKE,),
) -> DataFrame:
    """Return the ``id`` of each holder that could meet the threshold, given the downstream stakes.

    A holder's stake through one company is at most its ratio times that company's largest stake,
    with the company itself counting as 1. The upper bound sums the absolute values of these
    products, so it is valid for any ratios.
    """
    self_stake = (F.col("id") == F.col("company")).cast("int")
    max_stake = F.max(
        _greatest(
            [F.abs(F.col(measure.name) + self_stake) for measure in stake_measures]
        )
    )
    max_stakes_df = downstream_df.groupBy(F.col("id").alias("dstid")).agg(
        max_stake.alias("peak")
    )
    ratio = _greatest([F.abs(F.expr(measure.of_edge)) for measure in stake_measures])
    return (
        graph.join_on_company(max_stakes_df.where(F.col("peak") > 1), "left")
        .groupBy(F.col("srcid").alias("id"))
        .agg(F.sum(ratio * F.coalesce("peak", F.lit(1.0))).alias("bound"))
        .where(meets_threshold(F.col("bound") * _ROUNDING_MARGIN, threshold))
        .select("id")
    )


def compute_routes(
    graph: Graph,
    measures: Sequence[Measure] = (STAKE,),
    max_hops: int = MAX_HOPS,
    first: Graph | None = None,
) -> DataFrame:
    """Compute stakes as in :func:`compute_stakes`, split by the first company on each walk.

    Returns ``(id, child, company, *measures)`` directly from a join, with no further shuffle.
    """
    first = first or graph
    if validate_max_hops(max_hops) == 1:
        measure_names = [measure.name for measure in measures]
        return get_one_hop_walks(first, measures).selectExpr(
            "id", "company AS child", "company", *measure_names
        )
    downstream_df = compute_reachability(graph, measures, max_hops - 1, first)
    return prepend_edges(first, downstream_df, measures, with_leaves=True)


def compute_inner_stakes(
    graph: Graph, measures: Sequence[Measure], max_hops: int
) -> DataFrame:
    """Compute stakes as in :func:`compute_stakes`, only for holders with incoming edges."""
    return _compute_downstream_walks(
        graph, graph, measures, range(1, validate_max_hops(max_hops) + 1)
    )


def compute_reachability(
    graph: Graph, measures: Sequence[Measure], max_hops: int, first: Graph | None = None
) -> DataFrame:
    """Return ``(id, company, *measures)`` over walks of 0 to ``max_hops`` edges from held companies.

    Covers the companies held in ``first``, each of which reaches at least itself. Leaves
    (companies with no holdings, the majority) are excluded; see ``with_leaves`` in
    :func:`prepend_edges`.
    """
    return _compute_downstream_walks(
        graph, first or graph, measures, range(max_hops + 1)
    )


def get_one_hop_walks(
    graph: Graph, measures: Sequence[Measure] = (STAKE,)
) -> DataFrame:
    """Return the single-edge walks as ``(id, company, *measures)``."""
    measure_exprs = [f"{measure.of_edge} AS {measure.name}" for measure in measures]
    return graph.edges.selectExpr("srcid AS id", "dstid AS company", *measure_exprs)


def prepend_edges(
    graph: Graph,
    walks: Stored | DataFrame,
    measures: Sequence[Measure] = (STAKE,),
    with_leaves: bool = False,
) -> DataFrame:
    """Extend each ``(id, company)`` walk one hop backward to the direct holders of ``id``.

    Returns ``(id, child, company, *measures)``, where ``child`` is the input ``id``. If
    ``with_leaves`` is set, edges with no matching walk are kept as single-edge walks.
    """
    select_exprs = ["id AS dstid", "company", *_alias_with_prefix(measures, "rest")]
    if isinstance(walks, DataFrame):
        suffix_walks = walks.selectExpr(*select_exprs)
    else:
        suffix_walks = replace(walks, rows=walks.rows.selectExpr(*select_exprs))
    measure_exprs = []
    for measure in measures:
        expr = measure.of_both(measure.of_edge, f"rest_{measure.name}")
        if with_leaves:
            expr = f"if(company IS NULL, {measure.of_edge}, {expr})"
        measure_exprs.append(f"{expr} AS {measure.name}")
    company_expr = "coalesce(company, dstid) AS company" if with_leaves else "company"
    joined_df = graph.multiply(
        suffix_walks, ["dstid"], "left" if with_leaves else "inner"
    )
    return joined_df.selectExpr(
        "srcid AS id", "dstid AS child", company_expr, *measure_exprs
    )


def append(
    walks_df: DataFrame, graph: Graph, measures: Sequence[Measure] = (STAKE,)
) -> DataFrame:
    """Extend each ``(id, company)`` walk one hop forward to the direct holdings of ``company``.

    Returns ``(id, shareholder, company, *measures)``; ``shareholder`` is the input ``company``.
    """
    prefix_df = walks_df.selectExpr(
        "id", "company AS srcid", *_alias_with_prefix(measures, "head")
    )
    measure_exprs = [
        f"{m.of_both('head_' + m.name, m.of_edge)} AS {m.name}" for m in measures
    ]
    return graph.multiply(prefix_df, ["srcid"]).selectExpr(
        "id", "srcid AS shareholder", "dstid AS company", *measure_exprs
    )


def merge_walks(
    walks_df: DataFrame,
    measures: Sequence[Measure] = (STAKE,),
    keep: Column | None = None,
    first: Graph | None = None,
) -> DataFrame:
    """Aggregate walks with the same endpoints, then filter the result by ``keep``.

    ``first`` contains the starting edges of the walks; the partition count scales with its size.
    """
    group_keys = ["id", "company", *(m.name for m in measures if m.across is None)]
    if first:
        walks_df = repartition_by_size(
            walks_df, group_keys, _WALKS_PER_EDGE * first.size
        )
    agg_exprs = [
        F.expr(f"{m.across}({m.name}) AS {m.name}") for m in measures if m.across
    ]
    merged_df = (
        walks_df.groupBy(*group_keys).agg(*agg_exprs)
        if agg_exprs
        else walks_df.select(*group_keys).distinct()
    )
    return merged_df if keep is None else merged_df.where(keep)


def compute_pruned_stakes(
    edges_df: DataFrame, cutoff: float, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return ``(id, company, ratio)`` with contributions below the cutoff pruned.

    Edges with ratios outside [0, 1] are removed, so a product never increases along a walk and
    rows below the cutoff can be dropped early. Every walk above the cutoff is still counted, and
    no stake is overstated. Small holders of listed companies are dropped before the first join.
    """
    meets_cutoff = meets_threshold(F.col("ratio"), cutoff)
    graph = Graph(edges_df.where(meets_cutoff & F.col("ratio").between(0, 1)))
    return compute_stakes(graph, max_hops=max_hops, keep=meets_cutoff)


def _alias_with_prefix(measures: Sequence[Measure], prefix: str) -> list[str]:
    return [f"{measure.name} AS {prefix}_{measure.name}" for measure in measures]


def _greatest(columns: Sequence[Column]) -> Column:
    return F.greatest(*columns) if len(columns) > 1 else columns[0]


def _expand_outermost_level(
    first: Graph,
    downstream_df: DataFrame | None,
    measures: Sequence[Measure],
    keep: Column | None,
    into: DataFrame | None,
) -> DataFrame:
    walks_df = get_one_hop_walks(first if into is None else first.into(into), measures)
    if downstream_df is not None:
        walks_df = walks_df.unionByName(
            prepend_edges(first, downstream_df, measures).drop("child")
        )
    return merge_walks(walks_df, measures, keep, first)


def _compute_downstream_walks(
    graph: Graph,
    first: Graph,
    measures: Sequence[Measure],
    hop_range: range,
    keep: Column | None = None,
    into: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the walks from the companies held in ``first``; ``hop_range`` starts at 0 or 1.

    For the whole graph, edges are prepended so that all holders of a company reuse its downstream
    walks. For a small set of companies, edges are appended so that only the reachable subgraph is
    processed.
    """
    is_selective = first.size < _SELECTIVE_SHARE * graph.size
    second_hop_graph = (
        graph.held_by(first.companies()).stored() if is_selective else graph.inner
    )
    seed_graph = (
        second_hop_graph
        if is_selective or into is None
        else second_hop_graph.into(into).stored()
    )
    walks_df = one_hop_df = get_one_hop_walks(seed_graph, measures)
    for level in range(1, hop_range[-1]):
        previous_df = (
            walks_df
            if level == 1
            else merge_walks(walks_df, measures, keep, second_hop_graph)
        )
        if level % LEVELS_PER_PLAN == 0:
            previous_df = materialize(previous_df)
        if is_selective:
            extended_df = append(previous_df, graph, measures).drop("shareholder")
        else:
            # The edges are already materialized, so the join can reuse them without a copy.
            suffix_walks = (
                replace(seed_graph.table, rows=previous_df)
                if level == 1
                else previous_df
            )
            extended_df = prepend_edges(second_hop_graph, suffix_walks, measures).drop(
                "child"
            )
        walks_df = one_hop_df.unionByName(extended_df)
    if is_selective and into is not None:
        walks_df = graph.join_derived(walks_df, into.toDF("company"), "company")
    if 0 in hop_range:
        measure_exprs = [
            f"{measure.of_no_edge} AS {measure.name}" for measure in measures
        ]
        zero_hop_df = second_hop_graph.holders().selectExpr(
            "id", "id AS company", *measure_exprs
        )
        walks_df = zero_hop_df.unionByName(walks_df) if 1 in hop_range else zero_hop_df
    return merge_walks(walks_df, measures, keep, second_hop_graph)
