"""Read and write a corpus as a folder of token files, in parallel across executors.

The folder's ``manifest`` table lists the files in order, with the global offset of each file's
first token. Every task attempt writes uniquely named files, and only those from attempts that Spark
commits are added to the manifest. A lost executor or a speculative task therefore leaves at worst
an orphaned file, and a folder without a manifest is incomplete.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakelens.llm.batches import slices, slice_by_offsets
from stakelens.llm.tables import join_lookup, stage, sanitize_text
from stakelens.llm.tokens.file_format import TokenReader, TokenWriter
from stakelens.sources.filesystem import glob, make_folder, qualify_path

Encoder = Callable[[pa.Array], pa.ListArray]

# Use large slices so that the encoder benefits from repeated words within each slice.
_WRITE_SLICE_SIZE = 6 << 20
_FILE_STATS_SCHEMA = (
    "task long, file string, start long, n_tokens long, n_documents long, n_bytes long"
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoder: Encoder | None = None,
    percentile: float = 90.0,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Write documents in ascending order of ``doc_id``, and return the manifest.

    With an ``encoder``, tokens come from ``text`` (null is treated as empty); otherwise from
    ``ids``. ``percentile`` is the percentage of a block's values that must fit its bit width. Files
    roll over after the slice of documents that reaches ``file_tokens``; documents are never split.

    Null ids sort last. Rows with duplicate ids are all written, ordered by content. Other columns
    are ignored, and empty input gives an empty manifest. The folder must be accessible to pyarrow
    on all executors, and must not already contain a manifest.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, got {percentile}"
        )
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if glob(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds tokens")
    make_folder(spark, folder)
    content = sanitize_text() if encoder else F.col("ids")
    # Spark collects a sample of the keys to set partition bounds, so use a prefix, not full texts.
    content_prefix = (
        F.substring("content", 1, 16) if encoder else F.slice("content", 1, 4)
    )
    sorted_df = (
        docs.select(F.col("doc_id").cast("long"), content.alias("content"))
        .repartitionByRange(F.asc_nulls_last("doc_id"), content_prefix)
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "content")
    )
    # An encoder is as large as its vocabulary. Broadcasting keeps it, along with its cache, loaded
    # across a worker's tasks.
    encoder_broadcast = spark.sparkContext.broadcast(_PickleByValue(encoder))
    write_partition = partial(
        _write_files, folder, encoder_broadcast, percentile, file_tokens
    )
    files_df = stage(sorted_df.mapInArrow(write_partition, _FILE_STATS_SCHEMA)).rows

    start_offset = F.sum("total").over(Window.orderBy("task")) - F.col("total")
    task_totals_df = files_df.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offsets = stage(task_totals_df.select("task", start_offset.alias("before")))
    manifest_df = join_lookup(files_df, task_offsets, ["task"]).withColumn(
        "start", F.col("before") + F.col("start")
    )
    manifest_df.drop("task", "before").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, tokens)`` for every document in a folder.

    ``start`` is the document's global token offset. ``tokens`` holds its token ids as
    little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    folder = qualify_path(spark, folder)
    files_df = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return files_df.repartition(max(1, files_df.count())).mapInArrow(
        partial(_read_files, folder),
        "doc_id long, start long, n_tokens long, tokens binary",
    )


class _PickleByValue:
    """Unpickles as the wrapped object, code included; broadcasts pickle classes by reference."""

    def __init__(self, wrapped: object):
        self._pickled = cloudpickle.dumps(wrapped)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _write_files(
    folder: str,
    shared: Broadcast[Encoder | None],
    percentile: float,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents and yield per-file stats; ``start`` is partition-relative."""
    fs, path = _storage(folder)
    encoder = shared.value
    partition_id = TaskContext.get().partitionId()
    start = 0
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["content"], _WRITE_SLICE_SIZE)
    )
    for first_chunk in chunks:
        filename = f"{partition_id:06}-{start:012}-{uuid4().hex}.tokens"
        with fs.open_output_stream(f"{path}/{filename}") as stream:
            writer = TokenWriter(stream, percentile)
            for chunk in chain([first_chunk], chunks):
                writer.add(
                    chunk["doc_id"],
                    encoder(chunk["content"]) if encoder else chunk["content"],
                )
                if writer.n_tokens >= file_tokens:
                    break
            writer.finish()
            size = stream.tell()
        counts = {
            "n_tokens": writer.n_tokens,
            "n_documents": writer.n_documents,
            "n_bytes": size,
        }
        yield pa.RecordBatch.from_pylist(
            [{"task": partition_id, "file": filename, "start": start, **counts}]
        )
        start += writer.n_tokens


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _storage(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{entry['file']}") as source:
            reader = TokenReader(source)
            doc_ids, doc_offsets = reader.documents()
            for row_slice in slice_by_offsets(doc_offsets):
                token_offsets = doc_offsets[row_slice.start : row_slice.stop + 1]
                ids = reader.tokens(token_offsets[0], token_offsets[-1]).astype(
                    "<u4", copy=False
                )
                byte_offsets = (
                    (token_offsets - token_offsets[0]) * ids.itemsize
                ).astype("int32")
                buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[row_slice],
                        "start": entry["start"] + token_offsets[:-1],
                        "n_tokens": token_offsets[1:] - token_offsets[:-1],
                        "tokens": pa.Array.from_buffers(
                            pa.binary(), len(byte_offsets) - 1, buffers
                        ),
                    }
                )


def _storage(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a pyarrow file system and a path within it."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
