"""Company features derived from the ownership graph and the company register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.dates import parse_day
from stakelens.functions.ratios import clamp, is_finite
from stakelens.operators.control import MAJORITY_THRESHOLD
from stakelens.operators.graph import Graph
from stakelens.operators.walks import MAX_HOPS
from stakelens.sources.scratch import materialize

STRUCTURE_FEATURES = (
    "holders",
    "person_holders",
    "held_total",
    "largest_holder",
    "held_by_persons",
    "traced_to_persons",
    "undisclosed_holders",
    "holder_portfolio",
    "front_portfolio",
    "holdings",
    "subsidiaries",
    "holds_total",
)


def round_for_determinism(value: Column) -> Column:
    """Round to 9 decimals, since a float sum's last digits depend on task completion order."""
    return F.rint(value * 1e9) / 1e9


def structure_features(graph: Graph, persons: DataFrame) -> DataFrame:
    """Return ``(company_id, *STRUCTURE_FEATURES)`` for each id that has holders or is not a person.

    ``holder_portfolio`` is the holding count of the company's largest holder, and
    ``front_portfolio`` is the maximum holding count among its person holders. Ratios are clamped
    to [0, 1] so that a data entry error does not dominate.
    """
    share = clamp(F.col("ratio"))
    is_person = F.col("is_person")
    portfolios = materialize(
        graph.edges.groupBy("srcid")
        .agg(
            F.count(F.lit(1)).alias("holdings"),
            F.count_if(share > MAJORITY_THRESHOLD).alias("subsidiaries"),
            round_for_determinism(F.sum(share)).alias("holds_total"),
        )
        .join(
            persons.toDF("srcid").withColumn("is_person", F.lit(True)), "srcid", "left"
        )
        .fillna({"is_person": False})
    )
    company_stats = materialize(
        graph.join_on_holder(portfolios)
        .groupBy("dstid")
        .agg(
            F.count(F.lit(1)).alias("holders"),
            F.count_if(is_person).alias("person_holders"),
            round_for_determinism(F.sum(share)).alias("held_total"),
            F.max(share).alias("largest_holder"),
            round_for_determinism(F.sum(F.when(is_person, share))).alias(
                "held_by_persons"
            ),
            F.count_if(F.col("ratio") == 0).alias("undisclosed_holders"),
            F.max(F.struct(share, "holdings"))["holdings"].alias("holder_portfolio"),
            F.max(F.when(is_person, F.col("holdings"))).alias("front_portfolio"),
        )
    )
    person_stakes = _propagate_person_stakes(
        graph, company_stats.select("dstid", "held_by_persons").dropna()
    )
    return (
        company_stats.join(person_stakes, "dstid", "left")
        .join(portfolios.withColumnRenamed("srcid", "dstid"), "dstid", "full")
        .where(F.col("holders").isNotNull() | ~is_person)
        .select(F.col("dstid").alias("company_id"), *STRUCTURE_FEATURES)
        .fillna(0)
    )


def _propagate_person_stakes(graph: Graph, held_by_persons: DataFrame) -> DataFrame:
    """Sum all persons' direct and indirect stakes by propagating one total per company."""
    stakes = direct_stakes = held_by_persons.toDF("srcid", "traced")
    indirect_stake = clamp(F.col("ratio")) * F.col("traced")
    for _ in range(MAX_HOPS - 1):
        stakes = (
            graph.inner.join_on_holder(stakes)
            .select(F.col("dstid").alias("srcid"), indirect_stake.alias("traced"))
            .unionByName(direct_stakes)
            .groupBy("srcid")
            .agg(F.sum("traced").alias("traced"))
        )
    return stakes.select("srcid", round_for_determinism(F.col("traced"))).toDF(
        "dstid", "traced_to_persons"
    )


def register_features(companies: DataFrame, dt: str) -> DataFrame:
    """Return ``(company_id, log_capital, age)`` as of ``dt``; missing or invalid values are -1."""
    capital = F.col("capital")
    age_years = F.datediff(parse_day(F.lit(dt)), parse_day(F.col("founded"))) / 365.25
    return companies.select(
        "company_id",
        F.when(is_finite(capital) & (capital >= 0), F.log10(capital + 1)).alias(
            "log_capital"
        ),
        F.when(age_years >= 0, age_years).alias("age"),
    ).fillna(-1.0, ["log_capital", "age"])
