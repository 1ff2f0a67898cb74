"""Shared training utilities for the supervised models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

SEED = 7
_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8


@dataclass(frozen=True)
class ScoringResult:
    """A model's predictions and its evaluation metrics on the holdout set."""

    rows: DataFrame
    report: Mapping[str, float | int | None]


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column required by Spark ML."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def repartition_deterministically(
    examples: DataFrame, num_rows: int, *keys: str
) -> DataFrame:
    """Repartition training rows by key and sort within each partition.

    Tree learners draw random numbers per partition and row position. With a fixed layout the model
    depends only on the training examples, not on file order or the held-out rows.
    """
    num_partitions = max(_MIN_PARTITIONS, num_rows // _ROWS_PER_PARTITION)
    return examples.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
