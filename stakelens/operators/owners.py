"""Upstream ownership analysis: a company's owners and the intermediaries they hold it through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.ratios import exceeds_threshold, meets_threshold, rank_key
from stakelens.operators.graph import Graph, Subgraph
from stakelens.operators.walks import (
    DIRECT_RATIO,
    FIRST_RATIO,
    HOPS,
    MAX_HOPS,
    MIN_HOPS,
    STAKE,
    append,
    validate_max_hops,
    compute_inner_stakes,
    merge_walks,
    compute_routes,
    compute_stakes,
    compute_threshold_stakes,
)

# Minimum stake for a holder to count as an owner of the company.
OWNER_THRESHOLD = 0.25
# Minimum direct ratio for a holding to count as significant.
SIGNIFICANT_RATIO = 0.05


def find_large_stakes(
    graph: Graph,
    threshold: float = OWNER_THRESHOLD,
    max_hops: int = MAX_HOPS,
    into: DataFrame | None = None,
) -> DataFrame:
    """Return the stakes that meet ``threshold`` as ``(id, company, ratio)``.

    If ``into`` is given, only stakes in those companies are returned.
    """
    return compute_threshold_stakes(graph, threshold, max_hops=max_hops, into=into)


def find_beneficial_owners(
    graph: Graph,
    persons: DataFrame,
    companies: DataFrame,
    threshold: float = OWNER_THRESHOLD,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Find the persons whose total stake in a company meets ``threshold``.

    Returns ``(company, person, company_name, ratio, needs_look_through)``.

    ``needs_look_through`` flags owners who do not meet the threshold through direct holdings alone.
    """
    company_names = companies.select(
        F.col("company_id").alias("company"), "company_name"
    )
    owns_directly = F.coalesce(
        meets_threshold(F.col("direct_ratio"), threshold), F.lit(False)
    )
    return (
        compute_threshold_stakes(
            graph, threshold, (STAKE, DIRECT_RATIO), max_hops, graph.held_by(persons)
        )
        .join(company_names, "company", "left")
        .select(
            "company",
            F.col("id").alias("person"),
            "company_name",
            "ratio",
            (~owns_directly).alias("needs_look_through"),
        )
    )


def top_ultimate_owners(
    graph: Graph, top_n: int = 3, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Rank each company's ``top_n`` largest owners that are not held by anyone else.

    Returns ``(company, place, owner_id, ratio)``.

    Spark applies the limit on ``place`` in each task before the shuffle, so a company with
    millions of owners shuffles only a few rows per task.
    """
    held_by_others = graph.where(F.col("srcid") != F.col("dstid")).companies()
    root_holdings = Subgraph(
        graph, graph.join_on_holder(held_by_others.toDF("srcid"), "anti")
    )
    rank_window = Window.partitionBy("company").orderBy(
        rank_key(F.col("ratio")).desc(), "id"
    )
    return (
        compute_stakes(graph, max_hops=max_hops, first=root_holdings)
        .where((F.col("id") != F.col("company")) & exceeds_threshold(F.col("ratio"), 0))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("company", "place", F.col("id").alias("owner_id"), "ratio")
    )


def owners_by_last_hop(graph: Graph, max_hops: int = MAX_HOPS) -> DataFrame:
    """Split stakes by direct shareholder, the last holder on each walk.

    Returns ``(company, shareholder, owner_id, ratio)``.
    """
    upstream = graph.holders().selectExpr("id", "id AS company", "1D AS ratio")
    if validate_max_hops(max_hops) > 1:
        routes_to_holders = compute_routes(
            graph.into(graph.holders()).stored(), max_hops=max_hops - 1
        )
        upstream = merge_walks(upstream.unionByName(routes_to_holders.drop("child")))
    return append(upstream, graph).selectExpr(
        "company", "shareholder", "id AS owner_id", "ratio"
    )


def compute_person_coverage(
    graph: Graph, persons: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Compute how much of each company's ownership can be traced to persons.

    Returns ``(company, persons, traced, largest)``.
    """
    person_stakes = compute_stakes(
        graph, max_hops=max_hops, first=graph.held_by(persons).stored()
    )
    return (
        person_stakes.unionByName(
            graph.companies().toDF("company"), allowMissingColumns=True
        )
        .groupBy("company")
        .agg(
            F.count("id").alias("persons"),
            F.coalesce(F.sum("ratio"), F.lit(0.0)).alias("traced"),
            F.max("ratio").alias("largest"),
        )
    )


def find_conduits(
    graph: Graph, persons: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Measure the ownership that persons hold through each intermediate company.

    Returns ``(company, persons, targets, throughput)``.

    A walk through a company is an inbound walk followed by an outbound walk. Both halves are
    aggregated by company and length before they are multiplied, which avoids a many-to-many join
    of owners and targets.
    """
    lengths = range(1, validate_max_hops(max_hops - 1) + 1)
    hops, ratio = F.col("hops"), F.col("ratio")
    inbound = (
        compute_routes(graph, (HOPS, STAKE), max_hops - 1, first=graph.held_by(persons))
        .groupBy("company")
        .agg(
            F.count_distinct("id").alias("persons"),
            F.min("hops").alias("nearest"),
            *(
                F.sum(F.when(hops == n, ratio).otherwise(0.0)).alias(f"in_{n}")
                for n in lengths
            ),
        )
    )
    outbound = (
        compute_inner_stakes(graph, (HOPS, STAKE), max_hops - 1)
        .groupBy("id", "company")
        .agg(
            F.min("hops").alias("hops"),
            *(
                F.sum(F.when(hops <= n, ratio).otherwise(0.0)).alias(f"out_{n}")
                for n in lengths
            ),
        )
        .groupBy(F.col("id").alias("company"))
        .agg(
            F.array(*(F.count_if(hops <= n) for n in lengths)).alias("targets_within"),
            *(F.sum(f"out_{n}").alias(f"out_{n}") for n in lengths),
        )
    )
    throughput = sum(F.col(f"in_{n}") * F.col(f"out_{max_hops - n}") for n in lengths)
    return inbound.join(outbound, "company").select(
        "company",
        "persons",
        F.element_at("targets_within", max_hops - F.col("nearest")).alias("targets"),
        throughput.alias("throughput"),
    )


def select_chart_edges(
    edges: DataFrame, min_ratio: float = SIGNIFICANT_RATIO, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Select the significant upstream edges for each company's ownership chart.

    Returns ``(company, srcid, dstid, ratio, tier)``.

    Tier 1 holds the company directly, tier 2 holds tier 1, and so on.
    """
    significant_graph = Graph(edges.where(F.col("ratio") >= min_ratio))
    return compute_routes(significant_graph, (FIRST_RATIO, MIN_HOPS), max_hops).select(
        "company",
        F.col("id").alias("srcid"),
        F.col("child").alias("dstid"),
        F.col("first_ratio").alias("ratio"),
        F.col("min_hops").alias("tier"),
    )


def build_chart_documents(chart_edges: DataFrame) -> DataFrame:
    """Collect :func:`select_chart_edges` rows into one ``(company, edges)`` document per company."""
    edge = F.struct("tier", "srcid", "dstid", "ratio")
    return chart_edges.groupBy("company").agg(
        F.sort_array(F.collect_list(edge)).alias("edges")
    )
