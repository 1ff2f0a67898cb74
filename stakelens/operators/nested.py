"""The nested output format: one ``(id, values)`` row per id, ``values[child][company] = stake``.

It suits lookups by holder. Stakes are summed as flat rows and collected into maps only at the end.
A holder whose stakes exceed Spark's 2 GB row limit (about 30 million stakes) fails the job; the
flat output of :func:`stakelens.operators.walks.compute_routes` has no such limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.maps import add_maps, collect_map, collect_nested_map
from stakelens.functions.ratios import rank_key, multiply_ratios
from stakelens.operators.edges import explode_endpoints
from stakelens.operators.graph import Graph
from stakelens.operators.walks import (
    HOPS,
    MAX_HOPS,
    STAKE,
    validate_max_hops,
    compute_reachability,
    compute_routes,
)


def nest_edges(edges: DataFrame) -> DataFrame:
    """Return only the direct holdings as ``(id, values)``, for every source or destination id."""
    return _nest_by_id(
        explode_endpoints(edges, "ratio").selectExpr(
            "id", "if(is_holder, other, NULL) AS child", "map(other, ratio) AS stakes"
        )
    )


def build_nested_holdings(graph: Graph, max_hops: int = MAX_HOPS) -> DataFrame:
    """Return ``(id, values)`` for every id in the graph. Ids without holdings get an empty map."""
    if validate_max_hops(max_hops) == 1:
        return nest_edges(graph.edges)
    return _nest_by_id(
        build_branch_maps(graph, max_hops).unionByName(
            graph.companies(), allowMissingColumns=True
        )
    )


def build_branch_maps(graph: Graph, max_hops: int = MAX_HOPS) -> DataFrame:
    """Return a map of the stakes held through each edge as ``(id, child, stakes)``.

    Each company's inner map is built once and then scaled per holder, which avoids shuffling one
    row per stake. A company's holders are distributed across tasks based on the size of that map.
    """
    inner_maps = (
        compute_reachability(graph, (STAKE,), max_hops - 1)
        .groupBy(F.col("id").alias("dstid"))
        .agg(collect_map("company", "ratio").alias("below"))
    )
    scaled_stakes = F.transform_values(
        "below", lambda _, stake: multiply_ratios(F.col("ratio"), stake)
    )
    return graph.multiply(inner_maps, ["dstid"], "left", weight=F.size("below")).select(
        F.col("srcid").alias("id"),
        F.col("dstid").alias("child"),
        F.coalesce(scaled_stakes, F.create_map("dstid", "ratio")).alias("stakes"),
    )


def explode_holdings(nested: DataFrame) -> DataFrame:
    """Explode nested holdings into flat ``(id, child, company, ratio)`` rows."""
    branches = nested.select("id", F.explode("values").alias("child", "stakes"))
    return branches.select("id", "child", F.explode("stakes").alias("company", "ratio"))


def merge_routes(holdings: DataFrame) -> DataFrame:
    """Aggregate stakes split by first hop into ``(id, company, ratio, routes, main_child)``.

    The main child contributes the largest part of the stake; ties go to the smallest id.
    """
    sort_key = F.struct(-rank_key(F.col("ratio")), "child")
    return holdings.groupBy("id", "company").agg(
        F.sum("ratio").alias("ratio"),
        F.count(F.lit(1)).alias("routes"),
        F.min_by("child", sort_key).alias("main_child"),
    )


def build_stake_maps(graph: Graph, max_hops: int = MAX_HOPS) -> DataFrame:
    """Return each holder's company-to-ratio maps as ``(id, direct, indirect, total)``."""
    return (
        compute_routes(graph, (HOPS, STAKE), max_hops)
        .groupBy("id", "company", (F.col("hops") == 1).alias("is_direct"))
        .agg(F.sum("ratio").alias("ratio"))
        .withColumn("direct", F.when(F.col("is_direct"), F.col("company")))
        .withColumn("indirect", F.when(~F.col("is_direct"), F.col("company")))
        .groupBy("id")
        .agg(
            *(collect_map(kind, "ratio").alias(kind) for kind in ("direct", "indirect"))
        )
        .withColumn("total", add_maps(F.col("direct"), F.col("indirect")))
    )


def _nest_by_id(branches: DataFrame) -> DataFrame:
    """Collect ``(id, child, stakes)`` into one map per id, empty if all its children are null."""
    return branches.groupBy("id").agg(
        collect_nested_map("child", "stakes").alias("values")
    )
