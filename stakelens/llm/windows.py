"""Sliding windows and ranges over the words or bytes of one text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Odd multipliers for hash mixing: the golden ratio constant and a SplitMix64 constant.
_LEFT = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` items. The items must be unsigned 64-bit hashes."""
    return _reduce_windows(items, width, _hash_pairs)


def window_minima(items: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` items."""
    return _reduce_windows(items, width, np.minimum)


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Convert ranges to a mask of length ``size``. Ranges may overlap or extend out of bounds."""
    mask = np.zeros(size, bool)
    if len(starts):
        starts, stops = np.sort(starts), np.sort(stops)
        gaps = np.flatnonzero(starts[1:] > stops[:-1])
        for start, stop in zip(
            [starts[0], *starts[gaps + 1]], [*stops[gaps], stops[-1]]
        ):
            mask[max(start, 0) : max(stop, 0)] = True
    return mask


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each maximal run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    transitions = np.flatnonzero(padded[1:] != padded[:-1])
    return transitions[::2], transitions[1::2]


def _reduce_windows(items: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce sliding windows by repeatedly combining two narrower, possibly overlapping ones."""
    current_width = 1
    while step := min(current_width, width - current_width):
        items = combine(items[:-step], items[step:])
        current_width += step
    return items


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _LEFT
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SPREAD
    return mixed
