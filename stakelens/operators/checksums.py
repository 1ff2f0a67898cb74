"""Checksum validation of published stakes against the edges, without recomputing the stakes.

Every company gets a pseudo-random weight, and a holder's checksum is the weighted sum of its
stakes. The same sum can be derived from the edges with one value per company and level, regardless
of the number of connected pairs (Freivalds, 1977). An incorrect, missing, duplicate or misattributed
stake causes a mismatch, unless it is zero or negligible relative to the holder's other stakes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.operators.graph import Graph
from stakelens.operators.walks import LEVELS_PER_PLAN, MAX_HOPS, validate_max_hops
from stakelens.sources.scratch import materialize

# Allowed rounding error, relative to the sum of the absolute checksum terms.
TOLERANCE = 1e-9


def find_mismatched_holders(
    published: DataFrame, graph: Graph, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return ``(id, published, expected)`` for holders whose checksums differ (null if missing).

    ``published`` has ``(id, company, ratio)`` rows, either totals or split by first-hop company.
    """
    terms = published.select(
        "id", (F.col("ratio") * _checksum_weight("company")).alias("published")
    )
    signed_term = F.coalesce("published", -F.col("expected"))
    return (
        terms.unionByName(
            _expected_terms(graph, validate_max_hops(max_hops)),
            allowMissingColumns=True,
        )
        .groupBy("id")
        .agg(
            F.sum("published").alias("published"),
            F.sum("expected").alias("expected"),
            (F.abs(F.sum(signed_term)) > TOLERANCE * F.sum(F.abs(signed_term))).alias(
                "differs"
            ),
        )
        .where("differs")
        .drop("differs")
    )


def _checksum_weight(company_col: str) -> Column:
    """Hash each company id to a deterministic weight between 1 and 2."""
    return 1.5 + F.xxhash64(company_col) / 2.0**64


def _expected_terms(graph: Graph, max_hops: int) -> DataFrame:
    """Return ``(id, expected)`` with each edge's contribution to its holder's checksum."""
    terms = None
    for level in range(1, max_hops + 1):
        level_graph = graph if level == max_hops else graph.inner
        if terms is None:
            edges = level_graph.edges.withColumn("below", F.lit(0.0))
        else:
            downstream_sums = (
                terms.groupBy("id").agg(F.sum("expected")).toDF("dstid", "below")
            )
            if level % LEVELS_PER_PLAN == 0:
                downstream_sums = materialize(downstream_sums)
            edges = level_graph.join_on_company(downstream_sums, "left")
        total_weight = _checksum_weight("dstid") + F.coalesce("below", F.lit(0.0))
        terms = edges.select(
            F.col("srcid").alias("id"),
            (F.col("ratio") * total_weight).alias("expected"),
        )
    return terms
