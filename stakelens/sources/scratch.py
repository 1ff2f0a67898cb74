"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

Iterative operators cut their lineage by writing Parquet there. A written table outlives any
executor, and it gives the planner true sizes, so a small frontier is broadcast and a large one
is shuffled without any hint.

Each process works below one uniquely named folder of its own, which goes when Spark exits.
Nothing outside that folder is ever deleted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stakelens.sources import filesystem

# Compresses IDs and ratios much better than Spark's default codec, at about the same speed.
PARQUET_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
_WRITE_OPTIONS = {
    **PARQUET_COMPRESSION,
    # IDs and ratios have high cardinality, so Parquet would build dictionaries and discard them.
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
_PROCESS_FOLDER = f"stakelens-scratch-{uuid4().hex}"
_active_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a warehouse subdirectory in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (
        f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/stakelens-checkpoints"
    )


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique default output path, which is never cleaned up automatically."""
    return f"{get_scratch_root(spark)}/stakelens-output-{uuid4().hex}"


class ScratchFolder:
    """A unique temporary directory under this process's scratch directory."""

    def __init__(self, spark: SparkSession):
        parent = f"{get_scratch_root(spark)}/{_PROCESS_FOLDER}"
        fs, hadoop_path = filesystem.resolve_path(spark, parent)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        self._spark = spark
        self.path = f"{parent}/{uuid4().hex}"
        if (scope := _active_scope.get()) is not None:
            scope.append(self)

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = filesystem.resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Write results out before exiting."""
    folders: list[ScratchFolder] = []
    token = _active_scope.set(folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in folders:
            folder.remove()


@dataclass(frozen=True)
class Stored:
    """A DataFrame materialized in scratch storage, with its row count and observed metrics."""

    rows: DataFrame
    size: int
    metrics: Mapping[str, Any]
    folder: ScratchFolder

    def in_session(self, spark: SparkSession) -> Stored:
        """Return a copy that reads the same files in the given Spark session."""
        return replace(
            self, rows=spark.read.schema(self.rows.schema).parquet(self.folder.path)
        )

    def release(self) -> None:
        """Delete the underlying files immediately. ``rows`` cannot be read afterwards."""
        self.folder.remove()


def store(rows: DataFrame, **metrics: Column) -> Stored:
    """Materialize ``rows``, collecting named metrics during the write to avoid an extra job."""
    spark = rows.sparkSession
    folder = ScratchFolder(spark)
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = rows.observe(
        observation, F.count(F.lit(1)).alias("size"), *metric_exprs
    )
    observed_df.write.options(**_WRITE_OPTIONS).parquet(folder.path)
    metric_values = dict(observation.get)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    return Stored(materialized_df, metric_values.pop("size"), metric_values, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing it to scratch storage and reading it back."""
    return store(rows).rows
