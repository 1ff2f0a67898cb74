"""Direct shareholder analysis: cap table completeness and co-investor detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratios import exceeds_threshold, meets_threshold
from stakelens.operators.graph import Graph
from stakelens.operators.owners import SIGNIFICANT_RATIO

# A cap table is complete if the sum of its ratios is within these bounds.
COMPLETE_FROM = 0.999
COMPLETE_TO = 1.001
# Target number of holders per block when self-joining a company's holders.
_BLOCK = 500


def summarize_cap_tables(daily_edges: DataFrame) -> DataFrame:
    """Return holder count, total and largest ratio, concentration and status per day and company.

    Concentration is the Herfindahl index, the sum of the squared ratios.
    """
    ratio, total = F.col("ratio"), F.col("ratio_sum")
    status = (
        F.when(exceeds_threshold(total, COMPLETE_TO), "over")
        .when(meets_threshold(total, COMPLETE_FROM), "complete")
        .otherwise("under")
    )
    return (
        daily_edges.groupBy("dt", F.col("dstid").alias("company"))
        .agg(
            F.count(F.lit(1)).alias("holders"),
            F.sum(ratio).alias("ratio_sum"),
            F.max(ratio).alias("ratio_max"),
            F.sum(ratio * ratio).alias("concentration"),
        )
        .withColumn("status", status)
    )


def find_co_investors(
    edges: DataFrame, min_ratio: float = SIGNIFICANT_RATIO
) -> DataFrame:
    """Return ``(holder_a, holder_b, shared, overlap)`` for holders sharing two or more companies.

    This is an exact set-similarity join with a prefix filter. If two portfolios share two
    companies, at least one is not the most widely held company in either. Each holder's most widely
    held company is therefore excluded from candidate generation and only checked for pairs found
    elsewhere. This avoids a quadratic self-join on a company that everyone holds.
    """
    positions = _positions(edges, min_ratio)
    prefix = positions.where(F.col("dstid") != F.col("most_crowded.dstid"))
    num_blocks = F.ceil(F.col("crowd") / _BLOCK)
    left, right = (
        prefix.select(
            "dstid",
            block.alias("block"),
            F.col("srcid").alias(f"holder_{side}"),
            F.col("companies").alias(f"companies_{side}"),
            F.col("most_crowded").alias(f"withheld_{side}"),
        )
        for side, block in (
            ("a", F.pmod(F.xxhash64("srcid"), num_blocks)),
            ("b", F.explode(F.sequence(F.lit(0), num_blocks - 1))),
        )
    )
    # Of the two excluded companies, only the less widely held can be in the other portfolio.
    company_to_check = F.least("withheld_a", "withheld_b")
    excluded_from_a = company_to_check == F.col("withheld_a")
    other_holder = F.when(excluded_from_a, F.col("holder_b")).otherwise(
        F.col("holder_a")
    )
    candidates = (
        left.join(right, ["dstid", "block"])
        .where(F.col("holder_a") < F.col("holder_b"))
        .groupBy(
            "holder_a",
            "holder_b",
            (F.col("companies_a") + F.col("companies_b")).alias("companies"),
            other_holder.alias("srcid"),
            company_to_check["dstid"].alias("dstid"),
        )
        .agg(F.count(F.lit(1)).alias("in_prefixes"))
    )
    position_lookup = positions.select("srcid", "dstid", F.lit(1).alias("withheld_too"))
    num_shared = F.col("in_prefixes") + F.coalesce("withheld_too", F.lit(0))
    jaccard = num_shared / (F.col("companies") - num_shared)
    return (
        candidates.join(position_lookup, ["srcid", "dstid"], "left")
        .where(num_shared >= 2)
        .select(
            "holder_a", "holder_b", num_shared.alias("shared"), jaccard.alias("overlap")
        )
    )


def _positions(edges: DataFrame, min_ratio: float) -> DataFrame:
    """Return significant holdings whose holder and company each have at least two of them.

    Each row includes the company's holder count (``crowd``), the holder's company count
    (``companies``) and the holder's most widely held company (``most_crowded``).
    """
    is_significant = (F.col("ratio") >= min_ratio) & (F.col("srcid") != F.col("dstid"))
    graph = Graph(edges.where(is_significant).select("srcid", "dstid"))
    holder_counts = graph.edges.groupBy("dstid").agg(F.count(F.lit(1)).alias("crowd"))
    with_counts = Graph(graph.join_on_company(holder_counts))
    portfolios = with_counts.edges.groupBy("srcid").agg(
        F.count(F.lit(1)).alias("companies"),
        F.max(F.struct("crowd", "dstid")).alias("most_crowded"),
    )
    positions = with_counts.join_on_holder(portfolios.where(F.col("companies") >= 2))
    return Graph(positions.where(F.col("crowd") >= 2)).edges
