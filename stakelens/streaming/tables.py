"""A merge-on-read Parquet table with exactly-once micro-batch updates.

Parquet files are immutable, and rewriting a large table for every micro-batch would dominate the
job's cost. Instead, each batch writes only its new rows and tombstones for the keys it replaces.
Reads apply the tombstones with one anti-join. The table is periodically compacted into a snapshot
that starts a new generation, and only the latest generation is listed or read.

::

    <path>/generation-<n>/snapshot-<batch>  the full table as of that batch
    <path>/generation-<n>/rows-<batch>      rows added by a later batch
    <path>/generation-<n>/keys-<batch>      tombstones for rows from earlier batches

Each write attempt uses a new subdirectory and is committed once its ``_SUCCESS`` marker exists.
Files are never overwritten or deleted, so writes cannot conflict with concurrent readers or with
zombie tasks from a failed run.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.operators.skew import semi_join
from stakelens.sources import filesystem
from stakelens.sources.scratch import PARQUET_COMPRESSION, Stored, store

# Batch ID for the initial load, written before the stream starts.
INITIAL_BATCH = -1
# Bucket counts are powers of two up to this limit, so a key's bucket in any directory is its
# bucket at this limit modulo the directory's bucket count.
_MAX_BUCKETS = 1 << 16


@dataclass
class BatchTable:
    """A table at ``path`` with a DDL ``schema``, supporting upserts and deletes by ``key``.

    If ``bucket_by`` is set, each directory is hash-partitioned on that column into buckets of
    about ``bucket_rows`` rows, so :meth:`rows_of` can prune buckets. If the table has a key, it
    must include ``bucket_by``.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    bucket_by: str | None = None
    bucket_rows: int = 100_000
    batches_per_snapshot: int = 25
    _generation: int | None = field(default=None, init=False)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return any(batch >= batch_id for batch in self._folders(self._newest())[0])

    def write(
        self, batch_id: int, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Append ``rows`` and logically delete all earlier rows whose key is in ``replacing``.

        Writes are idempotent across restarts: committed batches are skipped and partially
        written batches are retried.
        """
        generation = self._newest()
        data_dirs, _ = self._folders(generation)
        if any(batch >= batch_id for batch in data_dirs):
            return
        if len(data_dirs) > self.batches_per_snapshot:
            generation += 1
            self._save(generation, "snapshot", max(data_dirs), self.read())
        if replacing is not None and data_dirs:
            self._save(
                generation, "keys", batch_id, replacing.select(*self.key).distinct()
            )
        self._save(generation, "rows", batch_id, rows)

    def read(
        self, before: float = math.inf, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to the batch ID ``before``.

        ``before`` must be later than the latest snapshot's batch ID.
        """
        return self._read(before, buckets)

    def rows_of(self, ids_df: DataFrame) -> DataFrame:
        """Look up rows by the ``bucket_by`` values in single-column ``ids_df``, pruning buckets."""
        distinct_ids_df = ids_df.toDF(self.bucket_by).distinct()
        lookup_keys = store(
            distinct_ids_df, buckets=F.collect_set(self._bucket(_MAX_BUCKETS))
        )
        return self._read(math.inf, lookup_keys.metrics["buckets"], lookup_keys)

    def superseded_folders(self) -> list[str]:
        """List directories that new reads no longer use, for retention tooling to expire."""
        latest_generation = self._newest()
        folders = filesystem.glob(self.spark, f"{self.path}/generation-*")
        return [
            folder
            for folder in folders
            if _parse_folder_number(folder) < latest_generation
        ]

    def _read(
        self,
        before: float,
        buckets: Collection[int] | None,
        lookup_keys: Stored | None = None,
    ) -> DataFrame:
        """Read committed rows and apply tombstones with an anti-join.

        The join input is limited to rows matching ``lookup_keys`` if given, or otherwise to rows
        older than the latest tombstone batch.
        """
        data_dirs, tombstone_dirs = self._folders(self._newest())
        visible_batches = sorted(batch for batch in data_dirs if batch < before)
        tombstone_batches = [
            batch for batch in visible_batches[1:] if batch in tombstone_dirs
        ]
        rows = self._load([data_dirs[batch] for batch in visible_batches], buckets)
        if lookup_keys:
            rows = semi_join(rows, lookup_keys)
        if not tombstone_batches:
            return rows.drop("_batch")
        tombstones_df = self._load(
            [tombstone_dirs[batch] for batch in tombstone_batches], buckets
        ).alias("keys")
        rows = rows.alias("rows")
        key_conditions = [
            F.col(f"rows.{name}") == F.col(f"keys.{name}") for name in self.key
        ]
        join_conditions = [*key_conditions, F.col("rows._batch") < F.col("keys._batch")]
        if lookup_keys:
            return rows.join(tombstones_df, join_conditions, "anti").drop("_batch")
        is_older = F.col("_batch") < tombstone_batches[-1]
        retained_df = rows.where(is_older).join(tombstones_df, join_conditions, "anti")
        return retained_df.union(rows.where(~is_older)).drop("_batch")

    def _newest(self) -> int:
        """Return the latest generation, listing all once and then probing only for the next."""
        if self._generation is None or not self._folders(self._generation)[0]:
            generations = map(
                _parse_folder_number,
                filesystem.glob(self.spark, f"{self.path}/generation-*"),
            )
            self._generation = max(max(generations, default=0) - 1, 0)
        while self._folders(self._generation + 1)[0]:
            self._generation += 1
        return self._generation

    def _folders(self, generation: int) -> tuple[dict[int, str], dict[int, str]]:
        """Return the committed data and tombstone directories, each keyed by batch ID."""
        data_dirs, tombstone_dirs = {}, {}
        marker_pattern = f"{self.path}/generation-{generation}/*/*/_SUCCESS"
        for marker in filesystem.glob(self.spark, marker_pattern):
            kind, batch = marker.split("/")[-3].split("-", 1)
            (tombstone_dirs if kind == "keys" else data_dirs)[int(batch)] = (
                marker.removesuffix("/_SUCCESS")
            )
        return data_dirs, tombstone_dirs

    def _load(
        self, folders: Iterable[str], buckets: Collection[int] | None
    ) -> DataFrame:
        paths = []
        for folder in folders:
            if buckets is None or _parse_folder_number(folder) == 1:
                paths.append(folder)
            else:
                bucket_ids = {
                    bucket % _parse_folder_number(folder) for bucket in buckets
                }
                bucket_pattern = ",".join(map(str, bucket_ids))
                paths += filesystem.glob(
                    self.spark, f"{folder}/bucket={{{bucket_pattern}}}"
                )
        reader = self.spark.read.schema(f"{self.schema}, _batch bigint")
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _save(self, generation: int, kind: str, batch_id: int, rows: DataFrame) -> None:
        """Write ``rows`` to a new attempt directory whose name ends with the bucket count."""
        n_buckets = 1
        if self.bucket_by:
            n_buckets = min(
                _MAX_BUCKETS, 1 << (rows.count() // self.bucket_rows).bit_length()
            )
        rows = rows.withColumn("_batch", F.lit(batch_id).cast("long"))
        writer = rows.write
        if n_buckets > 1:
            bucketed_df = rows.withColumn("bucket", self._bucket(n_buckets)).hint(
                "rebalance", "bucket"
            )
            writer = bucketed_df.write.partitionBy("bucket")
        writer = writer.options(**PARQUET_COMPRESSION)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self.path}/generation-{generation}/{kind}-{batch_id}/{uuid4().hex}-{n_buckets}"
        )

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.bucket_by).cast("long")), F.lit(n_buckets))


def _parse_folder_number(folder: str) -> int:
    return int(folder.rpartition("-")[2])
