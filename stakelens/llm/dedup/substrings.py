"""Word-level substring deduplication, using anchors sampled with a difference cover.

A difference cover is a set of residues modulo a period such that every residue is the difference
of two members. Two matching passages therefore reach a cover position at the same word within one
period. Hashing a shorter window (an anchor) at only those positions misses no full-length match,
and with a period of 21 takes 5 hashes per 21 words.

The first pass finds duplicate anchors. The second extends them to the surrounding full windows and
finds the duplicates among those. Neither pass generates pairs: hashes are counted with map-side
aggregation, and the unique ones are joined back to their documents. A passage that appears in a
third of all documents therefore costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stakelens.llm.batches import add_columns_by_row, flat_map_rows
from stakelens.llm.windows import ranges_to_mask, find_runs, window_hashes
from stakelens.llm.tables import (
    ROW_KEY,
    keyed_texts,
    stage,
    unpack_columns,
    join_results,
)

# Search exhaustively for a minimum cover up to this period; use a direct construction above it.
_PERIOD_SEARCH_LIMIT = 31
# Sets of small integers are packed into longs, with ``number // 32`` in the high bits and a bitmap
# of ``number % 32`` in the low bits.
_BITMAP_BITS = 32
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a small set of residues whose differences cover every residue modulo ``period``."""
    if period > _PERIOD_SEARCH_LIMIT:
        step = math.isqrt(period)
        return tuple(
            sorted({*range(step), *(n % period for n in range(0, period + step, step))})
        )
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


class AnchorSampler:
    """Per-document anchor sampling, extension and removal for a given window length and period."""

    def __init__(self, window: int, period: int):
        if not 1 <= period <= window:
            raise ValueError(
                f"the period must be from 1 to the window's {window}, got {period}"
            )
        self.window = window
        self.period = period
        self.length = window - period + 1
        self._in_cover = np.isin(np.arange(period), difference_cover(period))

    def positions(self, n_words: int) -> np.ndarray:
        """Return the word offsets at which anchors start."""
        return np.flatnonzero(
            self._in_cover[np.arange(n_words - self.length + 1) % self.period]
        )

    def hash_anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor indices and 64-bit hashes. A collision only causes an extra extension."""
        word_hashes = _word_hashes(text)[:, 0]
        anchor_hashes = window_hashes(word_hashes, self.length)[
            self.positions(len(word_hashes))
        ]
        return np.arange(len(anchor_hashes)), anchor_hashes.view(np.int64)

    def extend(self, n_words: int, unique_anchors: np.ndarray) -> np.ndarray:
        """Return the start offsets of the windows that contain a duplicate anchor."""
        duplicate_starts = np.delete(
            self.positions(n_words), _decode_bitmaps(unique_anchors)
        )
        n_windows = max(0, n_words - self.window + 1)
        return np.flatnonzero(
            ranges_to_mask(
                duplicate_starts - self.period + 1, duplicate_starts + 1, n_windows
            )
        )

    def hash_extensions(
        self, text: bytes, unique_anchors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the index and both halves of the 128-bit hash of each :meth:`extend` window."""
        starts = self.extend(len(_word_bounds(text)[0]), unique_anchors)
        word_hashes = _word_hashes(text if len(starts) else b"")
        return (
            np.arange(len(starts)),
            *window_hashes(word_hashes, self.window)[starts].view(np.int64).T,
        )

    def cut(
        self, text: bytes, unique_anchors: np.ndarray, unique_windows: np.ndarray
    ) -> tuple:
        """Remove duplicate windows, returning the text and the total and removed word counts.

        Each word is removed with its trailing whitespace. All other whitespace is preserved.
        """
        starts, _ = _word_bounds(text)
        duplicate_starts = np.delete(
            self.extend(len(starts), unique_anchors), _decode_bitmaps(unique_windows)
        )
        is_removed = ranges_to_mask(
            duplicate_starts, duplicate_starts + self.window, len(starts)
        )
        bounds = (
            np.append(starts, len(text))[np.column_stack(find_runs(is_removed))]
            .ravel()
            .tolist()
        )
        retained_spans = [
            text[a:b] for a, b in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
        ]
        return b"".join(retained_spans), len(starts), np.count_nonzero(is_removed)


def remove_repeated_words(
    docs: DataFrame, window: int = 35, period: int = 21
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    Duplicates are detected on the original input, and all occurrences are removed, including those
    within one document. Adds the word counts ``n_words`` and ``n_removed``. A longer ``period``
    gives fewer but shorter anchors, with more false positives; it never changes the result.

    Null text becomes empty, and text shorter than a window is unchanged. IDs may be null or
    duplicated. Duplicate rows count as separate occurrences. Empty input gives empty output.
    """
    sampler = AnchorSampler(window, period)
    texts_df = keyed_texts(docs)
    anchors_df = flat_map_rows(
        texts_df, ROW_KEY, ["data"], "number int, low long", sampler.hash_anchors
    )
    unique_anchors_df = _collect_unique_occurrences(anchors_df, ["low"], "lone_anchors")
    windows_df = flat_map_rows(
        texts_df.join(unique_anchors_df, list(ROW_KEY), "left"),
        ROW_KEY,
        ["data", "lone_anchors"],
        "number int, low long, high long",
        sampler.hash_extensions,
    )
    unique_windows_df = _collect_unique_occurrences(
        windows_df, ["low", "high"], "lone_windows"
    )
    unique_df = stage(
        unique_anchors_df.join(unique_windows_df, list(ROW_KEY), "full")
    ).rows
    deduplicated_df = add_columns_by_row(
        join_results(docs, unique_df),
        ["data", "lone_anchors", "lone_windows"],
        "kept binary, n_words long, n_removed long",
        sampler.cut,
    )
    count_cols = {name: F.col(name) for name in ("n_words", "n_removed")}
    return unpack_columns(
        deduplicated_df, {"text": F.col("kept").cast("string"), **count_cols}
    )


def _collect_unique_occurrences(
    occurrences_df: DataFrame, hash_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Collect the indices of each document's globally unique hashes as ``output_col`` bitmaps."""
    first_occurrence = [
        F.first(column).alias(column) for column in (*ROW_KEY, "number")
    ]
    bitmap = F.expr(f"bit_or(shiftleft(1L, number % {_BITMAP_BITS}))")
    return stage(
        occurrences_df.groupBy(*hash_cols)
        .agg(F.count(F.lit(1)).alias("seen"), *first_occurrence)
        .where(F.col("seen") == 1)
        # Each task has few rows per document, so partial aggregation before the shuffle won't help.
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY, F.expr(f"number div {_BITMAP_BITS}").alias("chunk"))
        .agg(bitmap.alias("bitmap"))
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_list(F.shiftleft("chunk", _BITMAP_BITS) + F.col("bitmap")).alias(
                output_col
            )
        )
    ).rows


def _decode_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    bitmap_idx, bit_idx = np.nonzero(bitmaps[:, None] >> np.arange(_BITMAP_BITS) & 1)
    return (bitmaps[bitmap_idx] >> _BITMAP_BITS) * _BITMAP_BITS + bit_idx


def _word_hashes(text: bytes) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, text.split())), "<u8").reshape(
        -1, 2
    )


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    return find_runs(_IS_WORD_BYTE.take(np.frombuffer(text, np.uint8)))
