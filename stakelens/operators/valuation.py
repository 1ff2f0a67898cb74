"""Stakes valued at the registered capital of the companies held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratios import finite_or_zero
from stakelens.operators.graph import Graph
from stakelens.operators.walks import (
    DIRECT_RATIO,
    MAX_HOPS,
    STAKE,
    validate_max_hops,
    compute_inner_stakes,
    compute_stakes,
)


def portfolio_by_industry(
    graph: Graph, companies: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Aggregate stakes into ``(id, industry, n_companies, capital_held)``, excluding self-stakes.

    A missing industry defaults to ``unknown`` and missing capital to 0. A company's downstream
    stakes are valued once, before the join fans them out to that company's holders.
    """
    downstream = graph.companies().selectExpr("id", "id AS company", "1D AS ratio")
    if validate_max_hops(max_hops) > 1:
        downstream = downstream.unionByName(
            compute_inner_stakes(graph, (STAKE,), max_hops - 1)
        )
    company_attrs = companies.selectExpr("company_id AS company", "industry", "capital")
    valued_stakes = graph.join_derived(
        downstream, company_attrs, "company", "left"
    ).select(
        F.col("id").alias("dstid"),
        "company",
        F.coalesce("industry", F.lit("unknown")).alias("industry"),
        (F.col("ratio") * finite_or_zero(F.col("capital"))).alias("value"),
    )
    return (
        graph.multiply(valued_stakes, ["dstid"])
        .where(F.col("srcid") != F.col("company"))
        .groupBy(F.col("srcid").alias("id"), "industry")
        .agg(
            F.count_distinct("company").alias("n_companies"),
            F.sum(F.col("ratio") * F.col("value")).alias("capital_held"),
        )
    )


def compute_province_flows(
    graph: Graph, companies: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return ``(holder_province, company_province, pairs, direct_capital, total_capital)``.

    Walks start only at companies with a province, which filters out all persons up front.
    """
    with_province = companies.where(F.col("province").isNotNull())
    holders = with_province.select(
        F.col("company_id").alias("id"), F.col("province").alias("holder_province")
    )
    investees = with_province.select(
        F.col("company_id").alias("company"),
        F.col("province").alias("company_province"),
        finite_or_zero(F.col("capital")).alias("capital"),
    )
    direct_ratio = F.coalesce("direct_ratio", F.lit(0.0))
    stakes = compute_stakes(
        graph, (STAKE, DIRECT_RATIO), max_hops, first=graph.held_by(holders)
    )
    metrics = {
        "pairs": F.lit(1),
        "direct_capital": direct_ratio * F.col("capital"),
        "total_capital": F.col("ratio") * F.col("capital"),
    }
    # Pre-aggregate to one row per holder and province so large funds do not skew the holder join.
    return (
        graph.join_derived(
            stakes.where(F.col("id") != F.col("company")), investees, "company"
        )
        .groupBy("id", "company_province")
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
        .join(holders, "id")
        .groupBy("holder_province", "company_province")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
