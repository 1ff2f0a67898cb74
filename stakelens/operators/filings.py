"""Operators on holders' filings: nested lists of declared stakes, by directly held company.

A filing may be delivered more than once, so filings are deduplicated by ``filing_id``. A declared
ratio that is null or not finite is treated as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.maps import collect_map, collect_nested_map
from stakelens.functions.ratios import exceeds_threshold, finite_or_zero
from stakelens.operators.graph import Graph
from stakelens.operators.walks import (
    MAX_HOPS,
    merge_walks,
    prepend_edges,
    compute_stakes,
)


def explode_filings(filings: DataFrame) -> DataFrame:
    """Deduplicate filings and explode them into one row per entry.

    Returns ``(filing_id, holder_id, opens_filing, child, company, ratio)``.

    Empty filings and branches keep one row with nulls. ``opens_filing`` flags exactly one row of
    every filing, so filings can be counted without a distinct count.
    """
    branches = filings.dropDuplicates(["filing_id"]).select(
        "filing_id",
        "holder_id",
        F.posexplode_outer("branches").alias("branch_no", "branch"),
    )
    entries = branches.select(
        "filing_id",
        "holder_id",
        "branch_no",
        "branch.child",
        F.posexplode_outer("branch.stakes").alias("stake_no", "stake"),
    )
    return entries.select(
        "filing_id",
        "holder_id",
        (F.greatest("branch_no", "stake_no", F.lit(0)) == 0).alias("opens_filing"),
        "child",
        "stake.company",
        finite_or_zero(F.col("stake.ratio")).alias("ratio"),
    )


def flatten_filings(filings: DataFrame) -> DataFrame:
    """Flatten each filing into one map from company to total declared stake.

    Returns ``(filing_id, holder_id, totals)``.
    """
    return (
        explode_filings(filings)
        .groupBy("filing_id", "holder_id", "company")
        .agg(F.sum("ratio").alias("ratio"))
        .groupBy("filing_id", "holder_id")
        .agg(collect_map("company", "ratio").alias("totals"))
    )


def merge_filings(filings: DataFrame) -> DataFrame:
    """Merge each holder's filings, summing the ratios by child and company.

    Returns ``(holder_id, n_filings, values)``.

    Entries are aggregated as rows across all tasks before any map is built, so only distinct
    entries are collected, however many filings a holder has.
    """
    n_filings = F.sum("n_filings").alias("n_filings")
    return (
        explode_filings(filings.where(F.col("holder_id").isNotNull()))
        .withColumn("company", F.when(F.col("child").isNotNull(), F.col("company")))
        .groupBy("holder_id", "child", "company")
        .agg(
            F.count_if("opens_filing").alias("n_filings"), F.sum("ratio").alias("ratio")
        )
        .groupBy("holder_id", "child")
        .agg(n_filings, collect_map("company", "ratio").alias("stakes"))
        .groupBy("holder_id")
        .agg(n_filings, collect_nested_map("child", "stakes").alias("values"))
    )


def look_through_filings(graph: Graph, filings: DataFrame) -> DataFrame:
    """Compute one look-through step using the stakes declared in the filings.

    Returns ``(id, child, company, ratio)``. Every direct holder of a company is attributed that
    company and its declared stakes, scaled by the holder's share.
    """
    identity_stakes = _get_filers(filings).selectExpr(
        "id", "id AS company", "1D AS ratio"
    )
    return prepend_edges(
        graph,
        merge_walks(_get_declared_stakes(filings).unionByName(identity_stakes)),
        with_leaves=True,
    )


def find_discrepancies(
    graph: Graph, filings: DataFrame, tolerance: float = 0.05, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Find stakes where the filings and the register differ by more than ``tolerance``.

    Returns ``(holder_id, company, declared, computed)``.

    Stakes are computed only for holders with a filing. A missing side is null and compares as 0.
    """
    computed = compute_stakes(
        graph, max_hops=max_hops, first=graph.held_by(_get_filers(filings)).stored()
    )
    declared = _get_declared_stakes(filings).withColumnRenamed("ratio", "declared")
    difference = F.coalesce("declared", F.lit(0.0)) - F.coalesce("computed", F.lit(0.0))
    return (
        computed.unionByName(declared, allowMissingColumns=True)
        .groupBy(F.col("id").alias("holder_id"), "company")
        .agg(F.sum("declared").alias("declared"), F.sum("ratio").alias("computed"))
        .where(exceeds_threshold(F.abs(difference), tolerance))
    )


def _get_filers(filings: DataFrame) -> DataFrame:
    """Return the distinct holders with a filing, even an empty one, as ``(id)``."""
    return filings.selectExpr("holder_id AS id").dropna().distinct()


def _get_declared_stakes(filings: DataFrame) -> DataFrame:
    """Return the unaggregated entries with non-null keys as ``(id, company, ratio)``."""
    entries = explode_filings(filings).select(
        F.col("holder_id").alias("id"), "company", "ratio"
    )
    return entries.dropna(subset=["id", "company"])
