"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

A block stores 128 values as deltas from their minimum. The deltas are bit-packed at the width
required by a chosen percentile of them, and the few wider ones are patched from an exception list.
All integers are little-endian.

====================  =========================================================================
bytes                 content
====================  =========================================================================
4, 1, 1, 1            minimum, bit width, exception count, exception size
16 per bit of width   bit planes, lowest first; bit ``i`` of a plane belongs to value ``i``
1 per exception       its position in the block
size per exception    its high bits, above the bit width
====================  =========================================================================
"""

from __future__ import annotations

import math

import numpy as np

from stakelens.llm.batches import offsets, concat_ranges

BLOCK_SIZE = 128
HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_size", "u1")]
)
_BIT_PLANE_BYTES = BLOCK_SIZE // 8


def pack_blocks(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's size. The last block is padded with its minimum."""
    if padding := -len(values) % BLOCK_SIZE:
        values = np.append(
            values, np.full(padding, values[padding - BLOCK_SIZE :].min())
        )
    blocks = values.astype(np.uint32).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    base = sorted_blocks[:, 0]
    width = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - base
    )
    high_size = (_bit_length(sorted_blocks[:, -1] - base) - width + 7) // 8
    deltas = blocks - base[:, None]
    max_packable = ((1 << width) - 1).astype(np.uint32)
    block_idx, positions = np.divmod(
        np.flatnonzero(deltas > max_packable[:, None]), BLOCK_SIZE
    )
    n_exceptions = np.bincount(block_idx, minlength=len(blocks))

    sizes = (
        HEADER_DTYPE.itemsize
        + width * _BIT_PLANE_BYTES
        + n_exceptions * (1 + high_size)
    )
    block_offsets = offsets(sizes)
    data = np.zeros(block_offsets[-1], np.uint8)
    header = np.rec.fromarrays([base, width, n_exceptions, high_size], HEADER_DTYPE)
    _view_as_records(data, HEADER_DTYPE)[block_offsets[:-1]] = header
    plane_offsets = block_offsets[:-1] + HEADER_DTYPE.itemsize
    for bit in range(width.max()):
        plane = np.packbits(deltas & np.uint32(1 << bit) != 0, bitorder="little")
        has_plane = width > bit
        _view_as_bit_planes(data)[plane_offsets[has_plane] + bit * _BIT_PLANE_BYTES] = (
            plane.view(f"V{_BIT_PLANE_BYTES}")[has_plane]
        )
    exception_offsets = plane_offsets + width * _BIT_PLANE_BYTES
    data[concat_ranges(exception_offsets, n_exceptions)] = positions
    high_bytes = (
        (deltas[block_idx, positions] >> width[block_idx])
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
    )
    byte_mask = np.arange(4) < high_size[block_idx, None]
    data[concat_ranges(exception_offsets + n_exceptions, n_exceptions * high_size)] = (
        high_bytes[byte_mask]
    )
    return data, sizes


def unpack_blocks(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given byte offsets in ``data``."""
    header = _view_as_records(data, HEADER_DTYPE)[block_offsets]
    width, n_exceptions, high_size = (
        header[name].astype(np.int64) for name in HEADER_DTYPE.names[1:]
    )
    plane_offsets = block_offsets + HEADER_DTYPE.itemsize
    deltas = np.zeros((len(block_offsets), BLOCK_SIZE), np.uint32)
    for bit in range(width.max()):
        plane = np.zeros(len(block_offsets), f"V{_BIT_PLANE_BYTES}")
        has_plane = width > bit
        plane[has_plane] = _view_as_bit_planes(data)[
            plane_offsets[has_plane] + bit * _BIT_PLANE_BYTES
        ]
        bits = np.unpackbits(plane.view(np.uint8), bitorder="little").reshape(
            -1, BLOCK_SIZE
        )
        deltas |= np.left_shift(bits, bit, dtype=np.uint32)
    exception_offsets = plane_offsets + width * _BIT_PLANE_BYTES
    block_idx = np.repeat(np.arange(len(block_offsets)), n_exceptions)
    high_bytes = np.zeros((len(block_idx), 4), np.uint8)
    byte_mask = np.arange(4) < high_size[block_idx, None]
    high_bytes[byte_mask] = data[
        concat_ranges(exception_offsets + n_exceptions, n_exceptions * high_size)
    ]
    patches = high_bytes.view("<u4").ravel() << width[block_idx].astype(np.uint32)
    deltas[block_idx, data[concat_ranges(exception_offsets, n_exceptions)]] |= patches
    return (deltas + header["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _view_as_records(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a view in which item ``i`` is the record that starts at byte ``i``."""
    return np.ndarray(len(data) - dtype.itemsize + 1, dtype, data, strides=1)


def _view_as_bit_planes(data: np.ndarray) -> np.ndarray:
    return _view_as_records(data, np.dtype(f"V{_BIT_PLANE_BYTES}"))
