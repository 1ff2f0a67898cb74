"""Shell company scoring, trained on labels from analyst reviews."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratios import clamp
from stakelens.models.features import (
    STRUCTURE_FEATURES,
    register_features,
    structure_features,
)
from stakelens.models.training import (
    SEED,
    ScoringResult,
    repartition_deterministically,
    assemble_features,
)
from stakelens.operators.graph import Graph
from stakelens.sources.scratch import materialize, store

FEATURES = (*STRUCTURE_FEATURES, "log_capital", "age")
# Companies whose id is a multiple of this are scored but held out from training.
HOLDOUT_MODULUS = 5

log = logging.getLogger(__name__)


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return ``(company_id, label)`` with the latest non-null label for each company."""
    labeled = reviews.dropna(subset=["company_id", "is_shell"])
    return labeled.groupBy("company_id").agg(
        F.max_by("is_shell", "review_id").alias("label")
    )


def score_shells(
    graph: Graph, persons: DataFrame, companies: DataFrame, reviews: DataFrame, dt: str
) -> ScoringResult:
    """Return ``(company_id, label, held_out, score)`` for every registered company.

    Scores come from a random forest, and the report includes its holdout ROC AUC. If the training
    set lacks either class, no model is fitted and every company gets the smoothed shell rate.
    """
    label = F.col("label")
    held_out = F.col("held_out")
    examples = store(
        register_features(companies, dt)
        .join(structure_features(graph, persons), "company_id", "left")
        .fillna(0, list(STRUCTURE_FEATURES))
        .join(get_latest_labels(reviews), "company_id", "left")
        .withColumn("held_out", F.col("company_id") % HOLDOUT_MODULUS == 0),
        training_shells=F.count_if(~held_out & label),
        training_others=F.count_if(~held_out & ~label),
        held_out_shells=F.count_if(held_out & label),
        held_out_others=F.count_if(held_out & ~label),
    )
    counts = examples.metrics
    positives = counts["training_shells"]
    negatives = counts["training_others"]
    if positives and negatives:
        train_df = examples.rows.where(~held_out & label.isNotNull())
        train_df = repartition_deterministically(
            train_df, positives + negatives, "company_id"
        )
        # Regression on a 0/1 target predicts each leaf's fraction of shells, used as the score.
        model = RandomForestRegressor(
            labelCol="target",
            numTrees=40,
            maxDepth=7,
            minInstancesPerNode=10,
            seed=SEED,
        ).fit(
            assemble_features(train_df, FEATURES).withColumn(
                "target", label.cast("double")
            )
        )
        predictions = model.transform(assemble_features(examples.rows, FEATURES))
        scored = predictions.withColumn("score", clamp(F.col("prediction")))
    else:
        scored = examples.rows.withColumn(
            "score", F.lit((positives + 1) / (positives + negatives + 2))
        )
    scores = materialize(scored.select("company_id", "label", "held_out", "score"))
    auc = None
    if counts["held_out_shells"] and counts["held_out_others"]:
        holdout_df = scores.where(held_out & label.isNotNull()).withColumn(
            "label", label.cast("int")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            holdout_df
        )
    report = {**counts, "held_out_auc": auc}
    log.info("quality of the shell scores: %s", report)
    return ScoringResult(scores, report)
