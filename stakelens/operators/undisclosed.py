"""Lower and upper bounds for stakes that depend on undisclosed ratios.

The look-through treats an undisclosed ratio as 0, so any stake through such an edge is only a
lower bound. The same walks give an upper bound if the edge is assigned the entire share not held
by the company's disclosed holders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratios import meets_threshold, clamp
from stakelens.operators.graph import Graph
from stakelens.operators.owners import OWNER_THRESHOLD
from stakelens.operators.walks import MAX_HOPS, stake_by, compute_stakes


def compute_ratio_bounds(edges: DataFrame) -> DataFrame:
    """Return ``(srcid, dstid, ratio_min, ratio_max)`` from edges with an ``is_disclosed`` flag.

    Disclosed ratios are clamped to [0, 1], so a larger ratio never produces a smaller stake.
    """
    graph = Graph(edges.withColumn("ratio", clamp(F.col("ratio"))))
    remainders = (
        graph.edges.groupBy("dstid")
        .agg(
            F.when(~F.bool_and("is_disclosed"), clamp(1 - F.sum("ratio"))).alias(
                "remainder"
            )
        )
        .dropna()
    )
    return graph.join_on_company(remainders, "left").selectExpr(
        "srcid",
        "dstid",
        "ratio AS ratio_min",
        "if(is_disclosed, ratio, remainder) AS ratio_max",
    )


def find_possible_owners(
    edges: DataFrame,
    persons: DataFrame,
    threshold: float = OWNER_THRESHOLD,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return ``(company, person, ratio_min, ratio_max)`` where only the max meets the threshold.

    These persons are missing from the register of beneficial owners, but cannot be ruled out
    without further disclosure.
    """
    graph = Graph(compute_ratio_bounds(edges))
    bounds = (stake_by("ratio_min"), stake_by("ratio_max"))
    return (
        compute_stakes(graph, bounds, max_hops, first=graph.held_by(persons))
        .where(
            meets_threshold(F.col("ratio_max"), threshold)
            & ~meets_threshold(F.col("ratio_min"), threshold)
        )
        .selectExpr("company", "id AS person", "ratio_min", "ratio_max")
    )
