"""Jobs that publish model scores and persist their evaluation metrics."""

from __future__ import annotations

from pyspark.sql import functions as F

from stakelens.days import day_range
from stakelens.jobs.intake import COMPANY, HOLDER
from stakelens.models.anomalies import build_company_profiles, rank_anomalies
from stakelens.models.missing_ratios import estimate_ratios
from stakelens.models.shells import score_shells
from stakelens.models.training import ScoringResult
from stakelens.operators.changes import parse_valid_changes
from stakelens.operators.edges import deduplicate_edges, decode, get_persons
from stakelens.operators.graph import Graph
from stakelens.sources.register import Register
from stakelens.sources.scratch import scratch_scope
from stakelens.sources.warehouse import DAY_PARTITION, Field, Table, Warehouse

_HELD_OUT = Field(
    "held_out", "boolean", "whether the true value was kept from the model"
)

RATIO_ESTIMATES = Table(
    "ratio_estimates",
    "Estimates for undisclosed and held-out ratios",
    (
        HOLDER,
        COMPANY,
        _HELD_OUT,
        Field("predicted", "double", "from 0 to 1"),
        DAY_PARTITION,
    ),
)
SHELL_SCORES = Table(
    "shell_scores",
    "How likely each company is a shell",
    (
        Field("company_id", "bigint", "the company scored"),
        Field("label", "boolean", "the analysts' latest verdict, if any"),
        _HELD_OUT,
        Field("score", "double", "from 0 to 1"),
        DAY_PARTITION,
    ),
)
ANOMALIES = Table(
    "ownership_anomalies",
    "Companies ranked by how unusual their ownership and its changes are",
    (
        Field("company", "bigint", "the company ranked"),
        Field("rank", "bigint", "1 is the most unusual"),
        Field("score", "double", "its rarity in bits"),
        Field("reasons", "array<string>", "the features that stand out most"),
        DAY_PARTITION,
    ),
)
MODEL_QUALITY = Table(
    "model_quality",
    "Each run's quality on held-out examples",
    (
        Field("metric", "string", "what was measured"),
        Field("value", "double", "null if there was nothing to measure it on"),
        Field("scores", "string", "the table that the run wrote", partition=True),
        DAY_PARTITION,
    ),
)


@scratch_scope()
def publish_ratio_estimates(register: Register, warehouse: Warehouse, dt: str) -> None:
    """Estimate a day's undisclosed ratios and record the model and baseline errors."""
    _publish_scores(
        warehouse, RATIO_ESTIMATES, estimate_ratios(register.raw_edges(dt)), dt
    )


@scratch_scope()
def publish_shell_scores(register: Register, warehouse: Warehouse, dt: str) -> None:
    """Score each company's likelihood of being a shell company and record the ROC AUC."""
    decoded_df = decode(register.raw_edges(dt))
    companies_df = register.table("companies")
    reviews_df = register.table("company_reviews")
    result = score_shells(
        Graph(deduplicate_edges(decoded_df)),
        get_persons(decoded_df),
        companies_df,
        reviews_df,
        dt,
    )
    _publish_scores(warehouse, SHELL_SCORES, result, dt)


@scratch_scope()
def publish_anomalies(
    register: Register, warehouse: Warehouse, first_day: str, last_day: str
) -> None:
    """Rank companies by anomaly score over a date range and write the last day's partition."""
    days = day_range(first_day, last_day)
    decoded_df = decode(register.raw_edges(*days))
    changes_df = parse_valid_changes(register.table("edge_changes"))
    profiles_df = build_company_profiles(
        decoded_df, register.table("companies"), changes_df, days
    )
    warehouse.overwrite_partition(ANOMALIES, rank_anomalies(profiles_df), last_day)


def _publish_scores(
    warehouse: Warehouse, table: Table, result: ScoringResult, dt: str
) -> None:
    warehouse.overwrite_partition(table, result.rows, dt)
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"), F.lit(value).cast("double").alias("value")
        )
        for metric, value in result.report.items()
    ]
    metrics_df = warehouse.spark.range(0, 1, numPartitions=1).select(
        F.inline(F.array(*metric_structs))
    )
    warehouse.overwrite_partition(MODEL_QUALITY, metrics_df, table.name, dt)
