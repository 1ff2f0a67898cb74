"""Transitive closure and ownership look-through beyond the five-level limit.

Deep results are built from partial closures: a materialized table covering ``n`` levels, joined
with one covering ``m``, covers ``n + m``. A self-join doubles the depth, so a chain of a thousand
companies takes ten iterations. In a dense subgraph that self-join would cost far more than
expanding level by level, so its size is computed first, and doubling stops once it costs too much.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratios import exceeds_threshold
from stakelens.operators.graph import Graph, Subgraph
from stakelens.operators.skew import hot_key_join, grid_join
from stakelens.operators.walks import (
    MAX_HOPS,
    MIN_HOPS,
    STAKE,
    append,
    merge_walks,
    prepend_edges,
    get_one_hop_walks,
)
from stakelens.sources.scratch import Stored, materialize, store

# Relative cost: a joined row is aggregated map-side; a stored row is shuffled, written and reread.
_JOINED_ROWS_PER_STORED_ROW = 8
# Keep peeling source and sink vertices while that leaves less than this fraction of the edges.
_WORTH_PEELING = 0.85
# The total stake, and the part contributed by the deepest levels.
_DEEP_STAKE = (STAKE, replace(STAKE, name="late"))


@dataclass(frozen=True)
class _PartialClosure:
    """Rows ``(id, company, ...)`` up to depth ``levels``; ``is_open`` marks the frontier rows."""

    levels: int
    table: Stored
    is_open: Column

    @classmethod
    def of(cls, levels: int, rows: DataFrame, is_open: Column) -> _PartialClosure:
        return cls(levels, store(rows, open=F.count_if(is_open)), is_open)

    @property
    def open_rows(self) -> int:
        return self.table.metrics["open"]

    def replaced_by(self, successor: _PartialClosure) -> _PartialClosure:
        """Release this closure's table and return the successor computed from it."""
        self.table.release()
        return successor

    def continued(self, frontier: DataFrame, stride: _PartialClosure) -> DataFrame:
        """Join this closure's frontier rows, keyed by their end vertex ``id``, with a stride."""
        frontier_table = replace(self.table, rows=frontier)
        return grid_join(stride.table, frontier_table, ["id"], scale=self.table)

    def doubles_within(self, max_rows: float) -> bool:
        """Check whether the self-join yields at most ``max_rows`` rows, without running it."""
        if self.open_rows * self.table.size <= max_rows:
            return True
        rows = self.table.rows
        incoming = rows.where(self.is_open).selectExpr(
            "company AS id", "true AS arrives"
        )
        outgoing = rows.selectExpr("id", "false AS arrives")
        join_size = F.expr(
            "double(count_if(arrives)) * count_if(NOT arrives) AS joined"
        )
        sizes_by_id = incoming.unionByName(outgoing).groupBy("id").agg(join_size)
        return sizes_by_id.agg(F.sum("joined")).first()[0] <= max_rows

    def pays_to_double(self) -> bool:
        """Check whether the self-join costs less than rewriting the table once per level."""
        return self.doubles_within(
            _JOINED_ROWS_PER_STORED_ROW * self.levels * self.table.size
        )


class _ClosureExpansion:
    """Tracks the deepest partial closure and the shallower ones (strides) used to extend it."""

    def __init__(self, initial: _PartialClosure):
        self.deepest = initial
        self._strides = [initial]
        self._doubling = True

    def stride(self, at_most: float = float("inf")) -> _PartialClosure:
        """Return the deepest cost-effective stride covering no more than ``at_most`` levels."""
        if self._doubling and self._strides[-1].levels < self.deepest.levels <= at_most:
            self._doubling = self.deepest.pays_to_double()
            if self._doubling:
                self._strides.append(self.deepest)
        return next(
            stride for stride in reversed(self._strides) if stride.levels <= at_most
        )

    def replace(self, extended: _PartialClosure) -> None:
        """Replace the deepest closure, releasing the previous one unless it is used as a stride."""
        if self.deepest is not self._strides[-1]:
            self.deepest.table.release()
        self.deepest = extended

    def finish(self) -> DataFrame:
        """Release the strides and return the rows of the deepest closure."""
        for stride in self._strides:
            if stride is not self.deepest:
                stride.table.release()
        return self.deepest.table.rows


def compute_distances(graph: Graph) -> DataFrame:
    """Return ``(id, company, min_hops)`` for all reachable pairs of distinct ids, at any depth."""
    expansion = _ClosureExpansion(
        _build_distance_closure(1, get_one_hop_walks(graph, (MIN_HOPS,)))
    )
    while expansion.deepest.open_rows:
        expansion.replace(_extend_distances(expansion.deepest, expansion.stride()))
    return expansion.finish()


def try_compute_distances(graph: Graph, max_rows: int) -> DataFrame | None:
    """Like :func:`compute_distances`, but return ``None`` if a join would exceed ``max_rows``."""
    closure = _build_distance_closure(1, get_one_hop_walks(graph, (MIN_HOPS,)))
    while closure.open_rows:
        if not closure.doubles_within(max_rows):
            closure.table.release()
            return None
        closure = closure.replaced_by(_extend_distances(closure, closure))
    return closure.table.rows


def find_links_beyond_depth(graph: Graph, max_hops: int = MAX_HOPS) -> DataFrame:
    """Return ``(id, company, min_hops)`` for pairs whose shortest path exceeds ``max_hops``."""
    measures = (MIN_HOPS,)
    indirect = prepend_edges(graph, compute_distances(graph.inner), measures).drop(
        "child"
    )
    shortest = merge_walks(
        indirect.unionByName(get_one_hop_walks(graph, measures)), measures
    )
    return shortest.where(
        (F.col("min_hops") > max_hops) & (F.col("id") != F.col("company"))
    )


def find_nearest_sources(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return ``(id, min_hops, start)`` for the distinct ids in ``sources`` and all ids they reach.

    Runs a multi-source breadth-first search, breaking ties by the smallest source id. Visited
    vertices are removed from the graph, and the stride doubles for as long as its table stays
    within a small multiple of the edge count.
    """
    hops = F.col("min_hops")
    frontier = materialize(sources.selectExpr("id", "0 AS min_hops", "id AS start"))
    unvisited = Subgraph(
        graph, graph.join_on_company(frontier.selectExpr("id AS dstid"), "anti")
    )
    stride = _build_distance_closure(1, get_one_hop_walks(unvisited, (MIN_HOPS,)))
    results, depth = [frontier], 0
    while True:
        candidates = hot_key_join(
            stride.table, frontier.drop("min_hops"), ["id"], spread_by="company"
        )
        nearest = F.min(F.struct((hops + depth).alias("min_hops"), "start")).alias(
            "nearest"
        )
        depth += stride.levels
        reached = store(
            candidates.groupBy("company")
            .agg(nearest)
            .selectExpr("company AS id", "nearest.*"),
            open=F.count_if(hops == depth),
        )
        results.append(reached.rows)
        if not reached.metrics["open"]:
            return reduce(DataFrame.unionByName, results)
        frontier = reached.rows.where(hops == depth)
        visited = reached.rows.selectExpr("id AS company")
        remaining = hot_key_join(
            stride.table, visited, ["company"], spread_by="id", how="anti"
        )
        stride = stride.replaced_by(_build_distance_closure(stride.levels, remaining))
        if stride.doubles_within(_JOINED_ROWS_PER_STORED_ROW * graph.size):
            stride = stride.replaced_by(_extend_distances(stride, stride))


def compute_converged_stakes(
    edges: DataFrame, max_hops: int = 50, last_hops: int = 10, tolerance: float = 0.001
) -> DataFrame:
    """Return ``(id, company, ratio, settled)``: stakes over all walks of up to ``max_hops`` edges.

    Edges with ratios outside [0, 1] are dropped first. ``settled`` is false if the stake has not
    converged: the ``last_hops`` deepest levels still add more than ``tolerance``, as in a cycle of
    100% holdings. No walks are pruned, and iteration stops early once none can be extended.
    """
    if not 0 < last_hops < max_hops:
        raise ValueError("last_hops must be at least 1 and less than max_hops")
    graph = Graph(edges.where(F.col("ratio").between(0, 1)))
    return _compute_deep_stakes(graph, max_hops - last_hops, max_hops).select(
        "id",
        "company",
        "ratio",
        (~exceeds_threshold(F.col("late"), tolerance)).alias("settled"),
    )


def _compute_deep_stakes(graph: Graph, tail_start: int, levels: int) -> DataFrame:
    """Return ``(id, company, ratio, late)``; ``late`` sums walks longer than ``tail_start`` edges.

    The interior vertices of a walk have both incoming and outgoing edges. They form a subgraph
    that can be reduced recursively in the same way. Most iterations therefore run on little more
    than cycles and long chains, and the peeled upstream and downstream edges are joined back once.
    """

    def add_direct_stakes(edges: Graph, indirect: DataFrame) -> DataFrame:
        direct = get_one_hop_walks(edges).withColumn("late", F.lit(0.0))
        return merge_walks(
            direct.union(indirect.select(direct.columns)), _DEEP_STAKE, first=edges
        )

    inner = graph.inner
    core = inner.into(inner.holders()).stored()
    if tail_start > 2 and core.size < _WORTH_PEELING * graph.size:
        core_stakes = _compute_deep_stakes(core, tail_start - 2, levels - 2)
        inner_stakes = add_direct_stakes(inner, append(core_stakes, inner, _DEEP_STAKE))
        return add_direct_stakes(graph, prepend_edges(graph, inner_stakes, _DEEP_STAKE))
    core.release()
    inner_stakes = _sum_power_series(graph, tail_start, levels).withColumnRenamed(
        "total", "ratio"
    )
    walks = prepend_edges(
        graph, inner_stakes.where(F.col("ratio").isNotNull()), _DEEP_STAKE
    )
    return merge_walks(walks, _DEEP_STAKE, first=graph)


def _build_distance_closure(levels: int, rows: DataFrame) -> _PartialClosure:
    non_self_pairs = rows.where(F.col("id") != F.col("company"))
    return _PartialClosure.of(
        levels, non_self_pairs, is_open=F.col("min_hops") == levels
    )


def _extend_distances(
    known: _PartialClosure, stride: _PartialClosure
) -> _PartialClosure:
    """Extend distances by one stride from the frontier, which any longer shortest path crosses."""
    frontier = known.table.rows.where(known.is_open).selectExpr(
        "id AS start", "company AS id", "min_hops AS so_far"
    )
    extended = known.continued(frontier, stride).selectExpr(
        "start AS id", "company", "so_far + min_hops AS min_hops"
    )
    shortest = merge_walks(known.table.rows.unionByName(extended), (MIN_HOPS,))
    return _build_distance_closure(known.levels + stride.levels, shortest)


def _sum_power_series(graph: Graph, tail_start: int, levels: int) -> DataFrame:
    """Sum ``I + W + ... + W^(levels - 1)`` from every held company.

    A partial closure of ``n`` levels sums the first ``n`` terms in ``total``, and those from
    ``W^tail_start`` on also in ``late``. ``power`` is the next term. Null means no such walk exists.
    """
    identity = graph.companies().selectExpr(
        "id", "id AS company", "1D AS total", "0D AS late"
    )
    one_hop = get_one_hop_walks(graph.inner).selectExpr(
        "id", "company", "ratio AS power", "0D AS late"
    )
    first_term = identity.unionByName(one_hop, allowMissingColumns=True)
    series = _ClosureExpansion(
        _PartialClosure.of(1, first_term, is_open=F.col("power").isNotNull())
    )
    for target_depth in (tail_start, levels):
        while series.deepest.levels < target_depth and series.deepest.open_rows:
            stride = series.stride(at_most=target_depth - series.deepest.levels)
            series.replace(
                _extend_series(
                    series.deepest, stride, is_late=target_depth > tail_start
                )
            )
    return series.finish()


def _extend_series(
    known: _PartialClosure, stride: _PartialClosure, is_late: bool
) -> _PartialClosure:
    """Extend the series by multiplying the ``power`` of ``known`` by the terms of the stride."""
    frontier = known.table.rows.where(known.is_open).selectExpr(
        "id AS start", "company AS id", "power AS weight"
    )
    new_terms = known.continued(frontier, stride).selectExpr(
        "start AS id",
        "company",
        "weight * total AS total",
        "weight * total AS late" if is_late else "0D AS late",
        "weight * power AS power",
    )
    summed = (
        new_terms.unionByName(known.table.rows.drop("power"), allowMissingColumns=True)
        .groupBy("id", "company")
        .agg(*(F.sum(name).alias(name) for name in ("total", "late", "power")))
        .where(F.col("total").isNotNull() | known.is_open)
    )
    return _PartialClosure.of(known.levels + stride.levels, summed, known.is_open)
