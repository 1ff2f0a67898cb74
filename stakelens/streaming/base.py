"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stakelens.session import STATE_SETTINGS
from stakelens.sources.register import FolderRegister
from stakelens.sources.scratch import Stored, scratch_scope, store
from stakelens.streaming.tables import BatchTable

log = logging.getLogger(__name__)


def deduplicate_changes(stream_df: DataFrame) -> DataFrame:
    """Deduplicate by ``change_id``, emitting each change in the first micro-batch containing it."""
    return stream_df.dropDuplicates(["change_id"])


class StreamJob(ABC):
    """A job that streams a register's files and stores its tables and checkpoints in ``folder``."""

    def __init__(self, register: FolderRegister, folder: str):
        self.register = register
        self.spark = register.spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def writers(self, files_per_batch: int | None) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name and ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far. Safe to read while the job is running."""

    def run(
        self, files_per_batch: int | None = None, interval: str | None = None
    ) -> DataFrame:
        """Run the job, resuming from any checkpoints, and return the result after it stops.

        By default, the job stops after processing all available data. With a trigger ``interval``
        such as ``"1 minute"``, it runs until its queries are stopped through ``spark.streams``.
        State is stored in RocksDB unless the session configures another state store provider.
        """
        for key, value in STATE_SETTINGS.items():
            if self.spark.conf.get(key, None) is None:
                self.spark.conf.set(key, value)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        queries = []
        try:
            for name, writer in self.writers(files_per_batch).items():
                writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
                queries.append(writer.trigger(**trigger).start())
            # Poll each query in turn so that a failure in any of them is raised promptly.
            while queries := [
                query for query in queries if not query.awaitTermination(1)
            ]:
                continue
        finally:
            for query in queries:
                query.stop()
        return self.result()


class ChangeLogJob(StreamJob):
    """A job that incrementally updates :attr:`table` from the change log.

    :meth:`select` runs in the streaming query and uses Spark's state store to emit only new or
    updated rows. :meth:`apply` then updates the stored tables using batch operations.
    """

    table: BatchTable

    def prepare(self) -> None:
        """Initialize any data the job needs before its first micro-batch."""

    @abstractmethod
    def select(self, change_log_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the change log."""

    @abstractmethod
    def apply(self, batch: Stored, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent, as failed batches are replayed."""

    def writers(self, files_per_batch: int | None) -> dict[str, DataStreamWriter]:
        self.prepare()
        stream_df = self.select(self.register.stream("edge_changes", files_per_batch))
        return {
            "changes": stream_df.writeStream.outputMode("update").foreachBatch(
                self._run_batch
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()

    def _table(
        self, name: str, schema: str, *key_cols: str, bucket_by: str | None = None
    ) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/{name}", schema, key_cols, bucket_by
        )

    @scratch_scope()
    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize so the stateful plan executes exactly once. Read the result back in the job's
        # session, because adaptive query execution (AQE) is disabled in the streaming session.
        batch = store(batch_df).in_session(self.spark)
        if batch.size:
            self.apply(batch, batch_id)
        log.info(
            "%s: batch %d brought %d new rows",
            type(self).__name__,
            batch_id,
            batch.size,
        )
