"""Approximate look-through counts and distributions, computed with mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.operators.graph import Graph
from stakelens.operators.walks import (
    MAX_HOPS,
    MIN_HOPS,
    STAKE,
    validate_max_hops,
    compute_stakes,
)
from stakelens.sources.scratch import materialize

# A HyperLogLog sketch has 2^12 buckets: at most 4 KB, a standard error of 1.6%, and nearly exact
# counts for small sets.
_SKETCH_BITS = 12
PERCENTILES = (10, 25, 50, 75, 90, 99)
# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# Sets of days are encoded as a bitmask in a single long, one bit per day.
_DAYS_PER_MASK = 62


def estimate_reach_counts(edges: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Estimate how many ids are within ``max_hops`` downstream and upstream of each id.

    Returns ``(id, reaches, reached_by)``.

    Each id keeps one sketch instead of its set of ids (HyperANF; Boldi, Rosa and Vigna, 2011),
    so the cost scales with the number of edges even where the exact look-through would be huge.
    """
    graph = Graph(edges.select("srcid", "dstid"))
    downstream = _estimate_reachable_ids(
        graph, validate_max_hops(max_hops), upward=False
    ).toDF("id", "reaches")
    upstream = _estimate_reachable_ids(graph, max_hops, upward=True).toDF(
        "id", "reached_by"
    )
    return downstream.join(upstream, "id", "full").fillna(0, ["reaches", "reached_by"])


def _estimate_reachable_ids(graph: Graph, max_hops: int, upward: bool) -> DataFrame:
    """Estimate each id's reach count by merging its neighbours and their sketches at each hop."""
    if upward:
        id_col = "dstid"
        neighbour_col = "srcid"
        join_fn = Graph.join_on_holder
        intermediate_graph = graph.into(graph.holders()).stored()
    else:
        id_col = "srcid"
        neighbour_col = "dstid"
        join_fn = Graph.join_on_company
        intermediate_graph = graph.inner
    neighbour_sketch = F.hll_sketch_agg(neighbour_col, _SKETCH_BITS)
    first_level, *remaining_levels = [intermediate_graph] * (max_hops - 1) + [graph]
    sketches = first_level.edges.groupBy(id_col).agg(neighbour_sketch.alias("sketch"))
    for level in remaining_levels:
        sketches = (
            join_fn(level, sketches.toDF(neighbour_col, "beyond"), "left")
            .groupBy(id_col)
            .agg(
                F.hll_union(neighbour_sketch, F.hll_union_agg("beyond")).alias("sketch")
            )
        )
    return sketches.select(id_col, F.hll_sketch_estimate("sketch"))


def estimate_stake_quantiles(
    graph: Graph, percentiles: Sequence[int] = PERCENTILES, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return approximate stake percentiles per distance as ``(min_hops, pct, pairs, ratio)``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        compute_stakes(graph, (STAKE, MIN_HOPS), max_hops)
        .groupBy("min_hops")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.percentile_approx("ratio", probabilities, _RANK_ACCURACY).alias("ratio"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select("min_hops", "pairs", F.inline(F.arrays_zip("pct", "ratio")))
        .select("min_hops", "pct", "pairs", "ratio")
    )


def estimate_holders_per_industry(
    decoded: DataFrame,
    companies: DataFrame,
    days: Sequence[str],
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Estimate the number of distinct ids that reach each industry.

    Returns ``(industry, period, holders)``, where ``period`` is a day or ``all``.

    Industries are propagated upstream instead of companies, so an id has one row per industry
    however many companies it reaches. The daily sketches are merged to cover the whole period.
    """
    industries = companies.select(
        F.col("company_id").alias("dstid"), "industry"
    ).dropna()
    daily_sketches = reduce(
        DataFrame.union,
        (
            _build_daily_holder_sketches(
                decoded, industries, day_batch, validate_max_hops(max_hops)
            )
            for day_batch in batched(days, _DAYS_PER_MASK)
        ),
    )
    return (
        daily_sketches.withColumn("period", F.explode(F.array("dt", F.lit("all"))))
        .groupBy("industry", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("holders"))
    )


def _build_daily_holder_sketches(
    decoded: DataFrame, industries: DataFrame, days: Sequence[str], max_hops: int
) -> DataFrame:
    """Return a sketch of the holders per industry and day as ``(industry, dt, sketch)``.

    A walk counts only on the days when all of its edges exist.
    """
    days_array = F.lit(list(days))
    day_index = (F.array_position(days_array, F.col("dt")) - 1).cast("int")
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), day_index)
    graph = Graph(
        decoded.where(F.col("dt").isin(*days))
        .groupBy("srcid", "dstid")
        .agg(F.bit_or(day_bit).alias("edge_days"))
    )
    reachable_industries = own_industries = industries.withColumn(
        "days", F.lit(2 ** len(days) - 1).cast("long")
    )
    for _ in range(max_hops - 1):
        reachable_industries = (
            graph.inner.join_on_company(reachable_industries)
            .selectExpr("srcid AS dstid", "industry", "edge_days & days AS days")
            .unionByName(own_industries)
            .groupBy("dstid", "industry")
            .agg(F.bit_or("days").alias("days"))
        )
    return (
        graph.join_on_company(materialize(reachable_industries))
        .select("*", F.posexplode(days_array).alias("position", "dt"))
        .where("bit_get(edge_days & days, position) = 1")
        .groupBy("industry", "dt")
        .agg(F.hll_sketch_agg("srcid", _SKETCH_BITS).alias("sketch"))
    )
