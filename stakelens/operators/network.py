"""Network metrics for each id: distance to the nearest person and PageRank centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.operators.closure import find_nearest_sources
from stakelens.operators.edges import explode_endpoints, get_vertices
from stakelens.operators.graph import Graph
from stakelens.sources.scratch import materialize

# Materialize PageRank scores at this interval to keep query plans small.
_ITERATIONS_PER_PLAN = 5


def find_nearest_person(edges: DataFrame, persons: DataFrame) -> DataFrame:
    """Find the nearest upstream person for every id that is not a person.

    Returns ``(company, layers, nearest_person)``. Ties go to the smallest person id. ``layers`` and
    ``nearest_person`` are null if no person reaches the company at any depth.
    """
    graph = Graph(edges.select("srcid", "dstid"))
    return (
        get_vertices(graph.edges)
        .join(find_nearest_sources(graph, persons), "id", "left")
        .where(~F.col("min_hops").eqNullSafe(0))
        .selectExpr("id AS company", "min_hops AS layers", "start AS nearest_person")
    )


def compute_pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, distributing each company's score to its holders pro rata.

    Returns ``(id, score)``.

    Scores start at 1. From the first iteration on, every score is ``1 - damping`` plus a surplus,
    and only ids with both incoming and outgoing edges propagate a surplus. The iterations therefore
    run on the edges between those ids, and the full graph is joined once at the end.
    """
    if iterations < 2:
        raise ValueError("influence needs at least two iterations")
    graph, base_score = Graph(edges), 1 - damping
    positive_graph = graph.where(F.col("ratio") > 0)
    totals = positive_graph.edges.groupBy("dstid").agg(F.sum("ratio").alias("total"))
    weight = (damping * F.col("ratio") / F.col("total")).alias("weight")
    weighted_graph = Graph(
        positive_graph.join_on_company(totals).select("srcid", "dstid", weight)
    )
    surplus = _propagate_surplus(weighted_graph.inner, base_score, iterations - 1)
    previous_score = base_score + F.coalesce("surplus", F.lit(0.0))
    return (
        weighted_graph.join_on_company(surplus, "left")
        .select(
            F.col("srcid").alias("id"), (F.col("weight") * previous_score).alias("part")
        )
        .unionByName(explode_endpoints(graph.edges).selectExpr("id", "0D AS part"))
        .groupBy("id")
        .agg((base_score + F.sum("part")).alias("score"))
    )


def _propagate_surplus(inner: Graph, base_score: float, iterations: int) -> DataFrame:
    """Return each inner holder's score in excess of ``base_score`` as ``(dstid, surplus)``."""
    holder_weights = materialize(
        inner.edges.groupBy("srcid").agg(F.sum("weight").alias("weight"))
    )
    base_contributions = holder_weights.select(
        "srcid", (base_score * F.col("weight")).alias("part")
    )
    core = inner.into(holder_weights.selectExpr("srcid AS id")).stored()
    surplus = holder_weights.selectExpr("srcid AS dstid", "weight AS surplus")
    for iteration in range(1, iterations):
        if iteration % _ITERATIONS_PER_PLAN == 0:
            surplus = materialize(surplus)
        surplus = (
            core.join_on_company(surplus)
            .selectExpr("srcid", "weight * surplus AS part")
            .unionByName(base_contributions)
            .groupBy(F.col("srcid").alias("dstid"))
            .agg(F.sum("part").alias("surplus"))
        )
    return surplus
