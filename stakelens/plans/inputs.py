"""Default report dates and helpers for loading common report inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakelens.days import next_day
from stakelens.operators.edges import deduplicate_edges, decode, get_persons
from stakelens.operators.graph import Graph
from stakelens.sources.register import FolderRegister

# Default report date and date range.
REPORT_DAY = "20240301"
FIRST_DAY = "20240227"
SECOND_DAY = next_day(FIRST_DAY)
LAST_DAY = "20240302"
# Default time zone for closing a reporting period.
REPORT_ZONE = "America/New_York"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a register table by name."""
    return FolderRegister(spark, folder).table(name)


def load_decoded_edges(spark: SparkSession, folder: str, *days: str) -> DataFrame:
    """Load the valid rows from both edge tables for the given days (all days by default)."""
    return decode(FolderRegister(spark, folder).raw_edges(*days))


def load_day_edges(spark: SparkSession, folder: str, dt: str) -> DataFrame:
    """Load one day's deduplicated edges, keeping the maximum ratio for each pair."""
    return deduplicate_edges(load_decoded_edges(spark, folder, dt))


def load_day_graph(spark: SparkSession, folder: str, dt: str) -> Graph:
    """Load one day's edges as a materialized graph."""
    return Graph(load_day_edges(spark, folder, dt))


def load_edges_and_persons(
    spark: SparkSession, folder: str, dt: str
) -> tuple[DataFrame, DataFrame]:
    """Load one day's edges and the holders that are natural persons."""
    decoded_df = load_decoded_edges(spark, folder, dt)
    return deduplicate_edges(decoded_df), get_persons(decoded_df)


def load_graph_and_persons(
    spark: SparkSession, folder: str, dt: str
) -> tuple[Graph, DataFrame]:
    """Load one day's graph and the holders that are natural persons."""
    edges_df, persons_df = load_edges_and_persons(spark, folder, dt)
    return Graph(edges_df), persons_df
