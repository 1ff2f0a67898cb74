"""Ownership chains that explain how a stake is held."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratios import meets_threshold, multiply_ratios
from stakelens.operators.graph import Graph
from stakelens.operators.owners import OWNER_THRESHOLD
from stakelens.operators.skew import HotKeys
from stakelens.operators.walks import (
    FIRST_RATIO,
    MAX_HOPS,
    MIN_HOPS,
    STAKE,
    Measure,
    validate_max_hops,
    find_candidate_holders,
    prepend_edges,
    compute_reachability,
    compute_stakes,
)
from stakelens.sources.scratch import materialize, store

# The walk with the largest ratio product. Break ties by fewest hops, then ids, for determinism.
_STRONGEST_CHAIN_MEASURE = Measure(
    name="strongest",
    of_edge="struct(ratio, -1 AS brevity, array(dstid) AS ids)",
    of_no_edge="struct(1D AS ratio, 0 AS brevity, CAST(array() AS array<bigint>) AS ids)",
    along="""struct(
        {head}.ratio * {rest}.ratio AS ratio,
        {head}.brevity + {rest}.brevity AS brevity,
        concat({head}.ids, {rest}.ids) AS ids)""",
    across="max",
)


def find_strongest_chains(
    edges: DataFrame, persons: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return ``(person, company, ratio, chain)``: each pair's walk with the largest ratio product.

    Only positive ratios are followed. Any suffix of an optimal walk is then also optimal, so one
    candidate per pair is enough at every level.
    """
    graph = Graph(edges.where(F.col("ratio") > 0))
    return compute_stakes(
        graph, (_STRONGEST_CHAIN_MEASURE,), max_hops, first=graph.held_by(persons)
    ).select(
        F.col("id").alias("person"),
        "company",
        "strongest.ratio",
        F.concat(F.array("id"), "strongest.ids").alias("chain"),
    )


def find_evidence_chains(
    graph: Graph,
    persons: DataFrame,
    threshold: float = OWNER_THRESHOLD,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return ``(person, company, chain, hops, ratio)`` for each walk in a beneficial owner's stake.

    A reachability index gives the edges that lead from a holder to a target and the minimum hop
    count. This prunes the search: every partial chain extends to a reported one, and the many
    walks of persons who are not beneficial owners are never enumerated.
    """
    measures = (STAKE, MIN_HOPS, FIRST_RATIO)
    reachability = materialize(
        compute_reachability(graph, measures, validate_max_hops(max_hops) - 1)
    )
    first_hop = graph.held_by(persons).stored()
    downstream_stakes = reachability.withColumn(
        "ratio", F.expr("ratio - int(id = company)")
    )
    first_hop = first_hop.held_by(
        find_candidate_holders(first_hop, downstream_stakes, threshold)
    ).stored()
    person_index = _ReachabilityIndex(
        prepend_edges(first_hop, reachability, measures, with_leaves=True)
    )
    company_index = _ReachabilityIndex(
        prepend_edges(graph.inner, reachability, measures[1:], with_leaves=True)
    )
    owners = (
        person_index.rows.groupBy("id", "company")
        .agg(F.sum("ratio").alias("stake"))
        .where(meets_threshold(F.col("stake"), threshold))
    )
    chains = owners.selectExpr(
        "id",
        "company",
        "id AS person",
        "string(id) AS chain",
        "0 AS hops",
        "1D AS product",
    )
    chains_by_length = []
    for hops, index in enumerate([person_index] + [company_index] * (max_hops - 1)):
        chains = materialize(index.follow(chains, max_hops - hops))
        chains_by_length.append(chains)
    return (
        reduce(DataFrame.unionByName, chains_by_length)
        .where(F.col("id") == F.col("company"))
        .select("person", "company", "chain", "hops", F.col("product").alias("ratio"))
    )


class _ReachabilityIndex:
    """Materialised next-hop table: ``id`` reaches ``company`` via ``child`` in ``min_hops``."""

    def __init__(self, routes: DataFrame):
        table = store(routes)
        self.rows = table.rows
        self._hot_pairs = HotKeys.of(table, ["id", "company"], spread_by="child")

    def follow(self, chains: DataFrame, remaining_hops: int) -> DataFrame:
        """Extend chains from ``id`` by one edge if the target is within ``remaining_hops``."""
        reachable = self.rows.where(F.col("min_hops") <= remaining_hops)
        return self._hot_pairs.join(reachable, chains).select(
            F.col("child").alias("id"),
            "company",
            "person",
            F.concat_ws(">", "chain", "child").alias("chain"),
            (F.col("hops") + 1).alias("hops"),
            multiply_ratios(F.col("product"), F.col("first_ratio")).alias("product"),
        )
