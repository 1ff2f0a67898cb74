"""Imputation of undisclosed ratios, which the look-through otherwise treats as zero."""

from __future__ import annotations

import logging

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratios import clamp
from stakelens.models.features import round_for_determinism
from stakelens.models.training import (
    SEED,
    ScoringResult,
    repartition_deterministically,
    assemble_features,
)
from stakelens.operators.edges import deduplicate_with_flags
from stakelens.operators.graph import Graph, Subgraph
from stakelens.sources.scratch import store

FEATURES = (
    "even_share",
    "remainder",
    "unknown_holders",
    "known_holders",
    "known_mean",
    "known_spread",
    "of_person",
    "holdings",
    "usual_ratio",
)
# Disclosed edges whose holder id is a multiple of this are scored but held out from training.
HOLDOUT_MODULUS = 10

log = logging.getLogger(__name__)


def build_edge_examples(raw_edges: DataFrame) -> DataFrame:
    """Return ``(srcid, dstid, ratio, held_out, known, *FEATURES)`` for each edge of one day.

    Features use only ``known`` ratios (disclosed and not held out) and exclude the edge's own, so
    they are computed identically for training and inference. The most predictive is
    ``even_share``: the share left after known holders, split evenly among the unknown ones.
    """
    disclosed = F.col("is_disclosed")
    held_out = disclosed & (F.col("srcid") % HOLDOUT_MODULUS == 0)
    split_cols = {
        "held_out": held_out,
        "known": F.when(disclosed & ~held_out, clamp(F.col("ratio"))),
    }
    graph = Graph(deduplicate_with_flags(raw_edges).withColumns(split_cols))
    known = F.col("known")
    company_stats, holder_stats = (
        graph.edges.groupBy(group_key).agg(
            F.count(F.lit(1)).alias(f"{prefix}_edges"),
            F.count(known).alias(f"{prefix}_known"),
            F.sum(known).alias(f"{prefix}_sum"),
            F.sum(known * known).alias(f"{prefix}_squares"),
        )
        for prefix, group_key in (("company", "dstid"), ("holder", "srcid"))
    )
    own_ratio = F.coalesce(known, F.lit(0.0))
    own_count = known.isNotNull().cast("long")
    others_count = F.col("company_known") - own_count
    others_sum = F.coalesce("company_sum", F.lit(0.0)) - own_ratio
    mean = F.try_divide(others_sum, others_count)
    remainder = clamp(1 - others_sum)
    unknown_count = F.col("company_edges") - others_count
    features = {
        "even_share": remainder / unknown_count,
        "remainder": remainder,
        "unknown_holders": unknown_count,
        "known_holders": others_count,
        "known_mean": mean,
        "known_spread": F.try_divide(
            F.col("company_squares") - own_ratio * own_ratio, others_count
        )
        - mean * mean,
        "of_person": F.col("of_person").cast("int"),
        "holdings": F.col("holder_edges"),
        "usual_ratio": F.try_divide(
            F.col("holder_sum") - own_ratio, F.col("holder_known") - own_count
        ),
    }
    enriched_edges = Subgraph(
        graph, graph.join_on_company(company_stats)
    ).join_on_holder(holder_stats)
    feature_cols = [
        F.coalesce(round_for_determinism(features[name]), F.lit(-1.0)).alias(name)
        for name in FEATURES
    ]
    return enriched_edges.select(
        "srcid", "dstid", "ratio", "held_out", "known", *feature_cols
    )


def estimate_ratios(raw_edges: DataFrame) -> ScoringResult:
    """Return ``(srcid, dstid, held_out, predicted)`` for a day's undisclosed and held-out edges.

    A random forest predicts the residual between the actual ratio and ``even_share``. The report
    compares its holdout mean absolute error with a baseline that predicts the training median.
    """
    known, ratio = F.col("known"), F.col("ratio")
    examples = store(
        build_edge_examples(raw_edges),
        training=F.count(known),
        median=F.percentile_approx(known, 0.5),
    )
    inference_df = examples.rows.where(known.isNull())
    if train_count := examples.metrics["training"]:
        train_df = repartition_deterministically(
            examples.rows.where(known.isNotNull()), train_count, "srcid", "dstid"
        )
        model = RandomForestRegressor(
            labelCol="departure",
            numTrees=8,
            maxDepth=7,
            minInstancesPerNode=20,
            featureSubsetStrategy="all",
            seed=SEED,
        ).fit(
            assemble_features(train_df, FEATURES).withColumn(
                "departure", known - F.col("even_share")
            )
        )
        inference_df = model.transform(assemble_features(inference_df, FEATURES))
    else:
        inference_df = inference_df.withColumn("prediction", F.lit(0.0))
    ground_truth = F.when(F.col("held_out") & ratio.between(0, 1), ratio)
    estimates = store(
        inference_df.select(
            "srcid",
            "dstid",
            "held_out",
            clamp(F.col("even_share") + F.col("prediction")).alias("predicted"),
            "ratio",
        ),
        held_out_edges=F.count(ground_truth),
        held_out_error=F.avg(F.abs(ground_truth - F.col("predicted"))),
        baseline_error=F.avg(F.abs(ground_truth - F.lit(examples.metrics["median"]))),
    )
    report = {"training_edges": train_count, **estimates.metrics}
    log.info("quality of the estimated ratios: %s", report)
    return ScoringResult(estimates.rows.drop("ratio"), report)
