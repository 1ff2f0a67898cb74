"""Byte-level substring deduplication, using sharded suffix arrays.

A suffix array only finds duplicates within its shard, so the corpus is sharded by content. Each
window gets a *route* (partition key) from its *minimizer*, the smallest hash of its n-grams, so
identical windows land in the same shard. Consecutive windows with the same route are shuffled as
one chunk (stretch) of text, and each task builds a suffix array of its chunks by external induced
sorting. Adjacent suffixes whose longest common prefix (LCP) spans a full window are duplicates.

Three lossless optimizations keep the shards small and balanced:

- Windows with a unique minimizer cannot have duplicates, and are dropped before the shuffle.
- Identical chunks are deduplicated and sent once, with a count.
- Routes that are still skewed, such as the boundary of a passage found in a third of all
  documents, are salted across several shards. Each shard finds its local duplicates and forwards
  one occurrence of every window. Those are resharded using longer minimizers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from stakelens.llm.batches import add_columns_by_row, flat_map_rows, offsets, slices
from stakelens.llm.dedup.external import Workspace
from stakelens.llm.dedup.induced_sort import MAX_LCP, SuffixArray, sort_suffixes
from stakelens.llm.tables import (
    ROW_KEY,
    keyed_texts,
    join_lookup,
    split_by_bloom_filter,
    stage,
    unpack_columns,
    join_sparse_results,
)
from stakelens.llm.windows import (
    ranges_to_mask,
    find_runs,
    window_hashes,
    window_minima,
)
from stakelens.sources.scratch import Stored

_BYTE_HASHES = np.array(
    [xxh64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)
# Log2 of the maximum number of windows per chunk.
_STRETCH_BITS = 13
# Minimizers with up to this many occurrences are routed by their first occurrence, which keeps the
# chunks of near-duplicates long. More frequent minimizers each get their own route.
_FOLLOWERS = 64
# A route is resharded if it exceeds 1 / _ROUTES_PER_SHARD of a shard. Each round divides the slack
# (window length minus minimizer length) by _SLACK_FACTOR.
_ROUTES_PER_SHARD = 2
_SLACK_FACTOR = 20
# Beyond this many tasks, shards grow instead; the external sort does not need them to fit in memory.
_MAX_SHARDS = 100_000
# Shard alphabet: 0 terminates the text, 1 terminates a chunk, and byte values start at 2.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_STRETCH = np.dtype(
    [("doc", "i8"), ("tag", "i4"), ("size", "i8"), ("copies", "i8"), ("parts", "i8")]
)
# A range of window starts in a chunk. If ``data`` is null, the windows are duplicates. Otherwise
# they are forwarded for cross-shard comparison, with ``settled`` set if all are known duplicates.
_RANGE = pa.schema(
    {
        "low": pa.int64(),
        "high": pa.int32(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "data": pa.binary(),
        "settled": pa.bool_(),
    }
)
_RANGES_PER_BATCH = 1024


@dataclass(frozen=True)
class _ShardingConfig:
    """Sharding settings. ``slack`` is the window length minus the minimizer length, in bytes."""

    window: int
    slack: int
    followers: int
    shard_bytes: int
    memory_items: int


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 400,
    shard_bytes: int = 2 << 20,
    memory_items: int = 1 << 20,
) -> DataFrame:
    """Find the bytes of ``text`` covered by a ``window``-byte substring that occurs more than once.

    Adds ``n_bytes``, ``removed`` (maximal duplicate ranges as ``(start, end)``) and ``kept`` (the
    remaining bytes). ``kept`` is binary because a range may split a multibyte character. All
    occurrences are removed, including overlapping ones in one text. Matches never span documents.

    Each task sorts about ``shard_bytes``, with in-memory arrays limited to ``memory_items``; neither
    affects the result. Null text is treated as empty, and text shorter than a window is unchanged.
    IDs may be null or duplicated. Duplicate rows count as separate occurrences. Empty input gives
    empty output.
    """
    if not 1 <= window <= MAX_LCP:
        raise ValueError(f"the window must be from 1 to {MAX_LCP} bytes, got {window}")
    sharding = _ShardingConfig(
        window, window * 3 // 4, _FOLLOWERS, shard_bytes, memory_items
    )
    duplicates = _find_repeated_windows(keyed_texts(docs), sharding)
    ranges_by_doc = stage(_per_text(duplicates.rows, "start", "stop"))
    duplicates.release()
    deduplicated_df = add_columns_by_row(
        join_sparse_results(docs, ranges_by_doc),
        ["data", "start", "stop"],
        "n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        partial(_remove_windows, window),
    )
    return unpack_columns(
        deduplicated_df, {name: F.col(name) for name in ("n_bytes", "removed", "kept")}
    )


def _find_repeated_windows(texts_df: DataFrame, sharding: _ShardingConfig) -> Stored:
    """Return the start offsets of duplicate windows as ``(doc, tag, start, stop)`` ranges."""
    chunks = _route_chunks(texts_df, sharding)
    # Treat each distinct chunk as its own document, keyed by a 96-bit content hash.
    key = F.col("low").alias("doc"), F.col("high").alias("tag")
    distinct_chunks = stage(
        chunks.rows.groupBy(*key, "route", "data").agg(
            F.count(F.lit(1)).alias("copies")
        ),
        n_bytes=F.coalesce(F.sum(F.length("data")), F.lit(0)),
    )
    shard_bytes = max(
        sharding.shard_bytes, distinct_chunks.metrics["n_bytes"] // _MAX_SHARDS
    )
    skewed_routes = stage(
        distinct_chunks.rows.groupBy("route")
        .agg(
            F.ceil(F.sum(F.length("data")) * _ROUTES_PER_SHARD / shard_bytes).alias(
                "parts"
            )
        )
        .where((F.col("parts") > 1) & F.lit(sharding.slack > 0))
    )
    n_shards = max(1, math.ceil(distinct_chunks.metrics["n_bytes"] / shard_bytes))
    shard_results = stage(
        join_lookup(distinct_chunks.rows, skewed_routes, ["route"])
        .fillna({"parts": 1})
        .repartition(n_shards, "route", F.pmod("doc", "parts"))
        .mapInArrow(partial(_search_shard, sharding), from_arrow_schema(_RANGE))
    )
    distinct_chunks.release()
    ranges_df = shard_results.rows.where(F.isnull("data")).select(
        "low", "high", "start", "stop"
    )
    if skewed_routes.size:
        forwarded_df = shard_results.rows.where(F.isnotnull("data"))
        ranges_df = ranges_df.unionByName(
            _find_cross_shard_repeats(forwarded_df, sharding)
        )
    # A duplicated chunk has exactly one range, so this join is never many-to-many.
    duplicates = stage(
        _apply_offsets(chunks.rows.join(ranges_df, ["low", "high"]), *ROW_KEY)
    )
    chunks.release()
    shard_results.release()
    return duplicates


def _find_cross_shard_repeats(
    forwarded_df: DataFrame, sharding: _ShardingConfig
) -> DataFrame:
    """Return ``(low, high, start, stop)`` for duplicates across the shards of a salted route."""
    key = "xxhash64(low, start) AS doc", "high AS tag"
    spans_df = forwarded_df.selectExpr(
        *key, "low", "high", "start AS offset", "data", "settled"
    )
    next_sharding = replace(
        sharding, slack=sharding.slack // _SLACK_FACTOR, followers=0
    )
    duplicates_df = _find_repeated_windows(
        spans_df.select(*ROW_KEY, "data"), next_sharding
    ).rows
    return _apply_offsets(
        spans_df.where(~F.col("settled")).join(duplicates_df, list(ROW_KEY)),
        "low",
        "high",
    )


def _apply_offsets(ranges_df: DataFrame, *key: str) -> DataFrame:
    return ranges_df.selectExpr(
        *key, "offset + start AS start", "offset + stop AS stop"
    )


def _route_chunks(texts_df: DataFrame, sharding: _ShardingConfig) -> Stored:
    """Return routed chunks with content hashes: ``(doc, tag, offset, route, data, low, high)``."""
    schema = "start int, stop int, minimizer long, seen int"
    segments = stage(
        flat_map_rows(
            texts_df, ROW_KEY, ["data"], schema, partial(_split_by_minimizer, sharding)
        )
    )
    doc_prefix = F.shiftleft(F.xxhash64(*ROW_KEY), 31 - _STRETCH_BITS)
    first_occurrence = F.min(doc_prefix + F.shiftright("start", _STRETCH_BITS))
    route = F.when(F.sum("seen") <= sharding.followers, first_occurrence).otherwise(
        F.col("minimizer")
    )
    routes = stage(
        segments.rows.groupBy("minimizer")
        .agg(F.sum("seen").alias("seen"), route.alias("route"))
        .where(F.col("seen") > 1)
        .drop("seen")
    )
    candidate_segments_df, _ = split_by_bloom_filter(
        segments.rows, routes, ["minimizer"]
    )
    routed_df = join_lookup(candidate_segments_df, routes, ["minimizer"], "inner")
    segments_by_doc = stage(_per_text(routed_df, "start", "stop", "route"))
    segments.release()
    routes.release()
    candidate_texts_df, _ = split_by_bloom_filter(texts_df, segments_by_doc, ROW_KEY)
    chunks = stage(
        flat_map_rows(
            candidate_texts_df.join(
                segments_by_doc.rows.hint("shuffle_hash"), list(ROW_KEY)
            ),
            ROW_KEY,
            ["data", "start", "stop", "route"],
            "offset long, route long, data binary",
            partial(_merge_segments, sharding.window),
        ).withColumns({"low": F.xxhash64("data"), "high": F.hash("data")})
    )
    segments_by_doc.release()
    return chunks


def _per_text(rows: DataFrame, *columns: str) -> DataFrame:
    """Aggregate each text's distinct rows into one array per column, sorted by the first column."""
    sorted_structs = F.sort_array(F.collect_set(F.struct(*columns)))
    grouped_df = rows.groupBy(*ROW_KEY).agg(sorted_structs.alias("all"))
    return grouped_df.select(
        *ROW_KEY, *(F.col("all")[name].alias(name) for name in columns)
    )


def _split_by_minimizer(
    sharding: _ShardingConfig, text: bytes
) -> tuple[np.ndarray, ...]:
    """Split a text into segments of consecutive windows that share a minimizer.

    A segment counts twice if its minimizer recurs in the text, since its windows may be duplicates
    of each other.
    """
    byte_hashes = _BYTE_HASHES.take(np.frombuffer(text, np.uint8))
    ngram_hashes = window_hashes(byte_hashes, sharding.window - sharding.slack)
    minima = window_minima(ngram_hashes, sharding.slack + 1)
    if not len(minima):
        return (np.empty(0, np.int64),) * 4
    bounds = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1], [True]]))
    minimizers = minima[bounds[:-1]]
    candidates = np.sort(ngram_hashes[ngram_hashes <= minimizers.max()])
    is_repeated = (
        candidates.searchsorted(minimizers, "right")
        - candidates.searchsorted(minimizers)
        > 1
    )
    return bounds[:-1], bounds[1:], minimizers.view(np.int64), 1 + is_repeated


def _merge_segments(
    window: int, text: bytes, starts: np.ndarray, stops: np.ndarray, routes: np.ndarray
) -> tuple[list, ...]:
    """Merge adjacent segments with the same route into chunks, and extract their bytes."""
    breaks = np.flatnonzero(
        (starts[1:] != stops[:-1]) | (routes[1:] != routes[:-1])
    ).tolist()
    max_windows = 1 << _STRETCH_BITS
    chunks = [
        (
            offset,
            routes[first],
            text[offset : min(offset + max_windows, stops[last]) + window - 1],
        )
        for first, last in zip([0, *(n + 1 for n in breaks)], [*breaks, -1])
        for offset in range(starts[first], stops[last], max_windows)
    ]
    return tuple(map(list, zip(*chunks)))


def _search_shard(
    sharding: _ShardingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate windows as ranges of start offsets within each chunk."""
    workspace = Workspace.of_task(sharding.memory_items)
    ranges = _iter_repeated_ranges(
        *_load_shard(batches, workspace), sharding.window, workspace
    )
    for rows in batched(ranges, _RANGES_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_RANGE)


def _iter_repeated_ranges(
    text: np.ndarray, chunks: np.ndarray, window: int, workspace: Workspace
) -> Iterator[tuple]:
    """Yield the :data:`_RANGE` rows for one shard."""
    suffix_array = sort_suffixes(text, _FIRST_BYTE + 256, window, workspace)
    is_repeated, is_representative = _mark_occurrences(suffix_array, window, workspace)
    offset = 0
    for block in workspace.blocks(len(chunks)):
        for doc, tag, size, n_copies, n_parts in chunks[block].tolist():
            # Exclude start offsets too close to the end of the chunk to fit a full window.
            starts = slice(offset, offset + size - window + 1)
            duplicate_mask = is_repeated[starts] | (n_copies > 1)
            for start, stop in zip(*find_runs(duplicate_mask)):
                yield doc, tag, start, stop, None, None
            if n_parts > 1:
                for start, stop in zip(*find_runs(is_representative[starts])):
                    data = (
                        text[offset + start : offset + stop + window - 1] - _FIRST_BYTE
                    )
                    all_duplicates = bool(duplicate_mask[start:stop].all())
                    yield doc, tag, start, stop, data.astype(
                        np.uint8
                    ).tobytes(), all_duplicates
            offset += size + 1


def _mark_occurrences(
    suffix_array: SuffixArray, window: int, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-position masks of repeated windows and of each distinct window's representative.

    The earliest occurrence is the representative, which keeps representatives contiguous in the
    text. A window whose suffixes span several blocks has one representative per block.
    """
    size = len(suffix_array.positions)
    is_repeated = workspace.zeros(size, bool)
    is_representative = workspace.zeros(size, bool)
    for block in workspace.blocks(size):
        positions = suffix_array.positions[block]
        matches_prev = suffix_array.common[block] >= window
        is_repeated[positions] = matches_prev | (
            suffix_array.common[1:][block] >= window
        )
        matches_prev[0] = False
        is_representative[
            np.minimum.reduceat(positions, np.flatnonzero(~matches_prev))
        ] = True
    return is_repeated, is_representative


def _load_shard(
    batches: Iterator[pa.RecordBatch], workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Spill chunks to disk, and return their concatenated symbols and a table of chunk metadata."""
    with workspace.spill_file() as text_file, workspace.spill_file() as metadata_file:
        for batch_slice in (
            batch[rows] for batch in batches for rows in slices(batch["data"])
        ):
            chunk_bytes = batch_slice["data"].to_pylist()
            sizes = list(map(len, chunk_bytes))
            symbols = np.frombuffer(b"".join(chunk_bytes), np.uint8) + np.uint16(
                _FIRST_BYTE
            )
            text_file.write(np.insert(symbols, offsets(sizes)[1:], _SEPARATOR))
            columns = [
                batch_slice["doc"],
                batch_slice["tag"],
                sizes,
                batch_slice["copies"],
                batch_slice["parts"],
            ]
            metadata_file.write(np.rec.fromarrays(columns, _STRETCH))
        text_file.write(np.array([_END], np.uint16))
        text_file.flush()
        metadata_file.flush()
        chunks = (
            np.memmap(metadata_file, _STRETCH, "r")
            if metadata_file.tell()
            else np.empty(0, _STRETCH)
        )
        return np.asarray(np.memmap(text_file, np.uint16, "r")), np.asarray(chunks)


def _remove_windows(
    window: int, text: bytes, starts: np.ndarray, stops: np.ndarray
) -> tuple:
    if not len(starts):
        return len(text), [], text
    is_removed = ranges_to_mask(starts, stops + window - 1, len(text))
    return (
        len(text),
        list(zip(*find_runs(is_removed))),
        np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
    )
