"""Reports based on sketches and ML models. Results are approximate, with error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakelens.days import day_range
from stakelens.models.anomalies import build_company_profiles, rank_anomalies
from stakelens.models.missing_ratios import estimate_ratios
from stakelens.models.shells import score_shells
from stakelens.operators import estimates
from stakelens.operators.changes import parse_valid_changes
from stakelens.plans.inputs import (
    FIRST_DAY,
    LAST_DAY,
    REPORT_DAY,
    load_day_edges,
    load_day_graph,
    load_decoded_edges,
    load_graph_and_persons,
    table,
)
from stakelens.sources.register import FolderRegister


def approx_reach_counts(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Estimate each id's number of downstream companies and upstream owners within five hops."""
    return estimates.estimate_reach_counts(load_day_edges(spark, folder, dt))


def approx_stake_quantiles(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Estimate stake quantiles at each hop distance, to help choose a depth and a cutoff."""
    return estimates.estimate_stake_quantiles(load_day_graph(spark, folder, dt))


def approx_distinct_holders(
    spark: SparkSession,
    folder: str,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Estimate each industry's distinct holder count, per day and over the whole period."""
    decoded_df = load_decoded_edges(spark, folder)
    companies_df = table(spark, folder, "companies")
    return estimates.estimate_holders_per_industry(
        decoded_df, companies_df, day_range(first_day, last_day)
    )


def missing_ratio_model(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Predict undisclosed ratios, along with held-out ratios for model evaluation."""
    return estimate_ratios(FolderRegister(spark, folder).raw_edges(dt)).rows


def shell_company_model(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Score each company's likelihood of being a shell, using a model trained on analyst labels."""
    graph, persons_df = load_graph_and_persons(spark, folder, dt)
    companies_df = table(spark, folder, "companies")
    reviews_df = table(spark, folder, "company_reviews")
    return score_shells(graph, persons_df, companies_df, reviews_df, dt).rows


def ownership_anomalies(
    spark: SparkSession,
    folder: str,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Rank all companies by how anomalous their ownership and its changes are, with reasons."""
    decoded_df = load_decoded_edges(spark, folder)
    companies_df = table(spark, folder, "companies")
    changes_df = parse_valid_changes(table(spark, folder, "edge_changes"))
    days = day_range(first_day, last_day)
    return rank_anomalies(
        build_company_profiles(decoded_df, companies_df, changes_df, days)
    )
