"""Stress tests that propagate losses from defaulting companies to their holders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratios import meets_threshold, clamp, finite_or_zero
from stakelens.operators.graph import Graph
from stakelens.operators.walks import LEVELS_PER_PLAN, MAX_HOPS, validate_max_hops
from stakelens.sources.scratch import materialize


def compute_default_losses(
    edges: DataFrame,
    companies: DataFrame,
    defaulters: DataFrame,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Compute each holder's loss when the companies in ``defaulters`` (``id``) default.

    Returns ``(id, direct_loss, loss, wiped_out)`` for every holder with a positive loss.

    A holder loses its share of each company's write-off. A defaulter writes off its entire capital.
    Any other company writes off its own loss, capped at its capital under limited liability.
    Losses propagate one level upstream per iteration. ``direct_loss`` comes from shares in the
    defaulters themselves, and an id is ``wiped_out`` if its loss reaches its capital.

    Self-loops and non-positive ratios are ignored, and ratios are capped at 1. An id without
    positive, finite capital propagates no loss and is never wiped out.

    The state is one number per company, and only the last iteration reads the edges of persons and
    top-level companies.
    """
    validate_max_hops(max_hops)
    exposures = edges.where((F.col("ratio") > 0) & (F.col("srcid") != F.col("dstid")))
    graph = Graph(
        exposures.select("srcid", "dstid", clamp(F.col("ratio")).alias("ratio"))
    )
    default_flags = defaulters.selectExpr("id", "true AS in_default").distinct()
    companies_with_capital = materialize(
        companies.where(finite_or_zero(F.col("capital")) > 0)
        .selectExpr("company_id AS id", "capital")
        .join(default_flags, "id", "left")
        .fillna({"in_default": False})
    )
    write_offs = initial_write_offs = companies_with_capital.where(
        "in_default"
    ).selectExpr("id AS dstid", "capital AS write_off", "in_default")
    for level in range(1, max_hops):
        if level > 1 and level % LEVELS_PER_PLAN == 1:
            write_offs = materialize(write_offs)
        impaired = _allocate_write_offs(graph.inner, write_offs).join(
            companies_with_capital.where("NOT in_default"), "id"
        )
        write_offs = initial_write_offs.unionByName(
            impaired.selectExpr(
                "id AS dstid", "least(capital, loss) AS write_off", "in_default"
            )
        )
    wiped_out = meets_threshold(F.col("loss") / F.col("capital"), 1).eqNullSafe(True)
    return (
        _allocate_write_offs(graph, write_offs)
        .where(F.col("loss") > 0)
        .join(companies_with_capital, "id", "left")
        .select("id", "direct_loss", "loss", wiped_out.alias("wiped_out"))
    )


def _allocate_write_offs(graph: Graph, write_offs: DataFrame) -> DataFrame:
    """Allocate write-offs to direct holders pro rata, returning ``(id, direct_loss, loss)``."""
    allocated_loss = F.col("ratio") * F.col("write_off")
    return (
        graph.join_on_company(write_offs)
        .groupBy(F.col("srcid").alias("id"))
        .agg(
            F.sum(F.when(F.col("in_default"), allocated_loss).otherwise(0.0)).alias(
                "direct_loss"
            ),
            F.sum(allocated_loss).alias("loss"),
        )
    )
