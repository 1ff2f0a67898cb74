"""Token file format: the token ids of consecutive documents as one stream of compressed blocks.

=====================  ========================================================================
bytes                  content, little-endian
=====================  ========================================================================
variable               compressed blocks; see :mod:`stakelens.llm.tokens.blocks`
8 per block, plus 8    start offset of each block, and end offset of the last block
13 per document        document id (8), id validity flag (1), token count (4)
8, 8, 8                footer: token count, document count, :data:`MAGIC`
=====================  ========================================================================

The block offset index lets a reader fetch any range of tokens without scanning the whole file.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from stakelens.llm.batches import offsets
from stakelens.llm.tokens.blocks import BLOCK_SIZE, pack_blocks, unpack_blocks

MAGIC = b"TOKPFOR1"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_OFFSET_DTYPE = np.dtype("<i8")
_FOOTER_FORMAT = "<QQ8s"


class TokenWriter:
    """Incrementally compresses documents into a stream. Only the two indexes stay in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, np.uint32)
        self._block_sizes = [np.empty(0, np.int64)]
        self._documents: list[bytes] = []
        self.n_tokens = 0
        self.n_documents = 0

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        """Append documents. Null lists count as empty, null tokens are skipped, negatives raise."""
        tokens = token_ids.flatten()
        token_counts = token_ids.value_lengths().fill_null(0).to_numpy()
        if tokens.null_count:
            token_counts = np.diff(
                offsets(np.asarray(tokens.is_valid()))[offsets(token_counts)]
            )
        columns = [doc_ids.fill_null(0), doc_ids.is_valid(), token_counts]
        self._documents.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE).tobytes())
        buffer = np.append(self._waiting, tokens.drop_null().cast(pa.uint32()))
        aligned_length = len(buffer) // BLOCK_SIZE * BLOCK_SIZE
        self._write_blocks(buffer[:aligned_length])
        self._waiting = buffer[aligned_length:].copy()
        self.n_tokens += int(token_counts.sum())
        self.n_documents += len(token_counts)

    def finish(self) -> None:
        """Flush the last block, then write the indexes and footer."""
        self._write_blocks(self._waiting)
        self._stream.write(
            offsets(np.concatenate(self._block_sizes)).astype(_OFFSET_DTYPE).tobytes()
        )
        self._stream.write(b"".join(self._documents))
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, self.n_tokens, self.n_documents, MAGIC)
        )

    def _write_blocks(self, values: np.ndarray) -> None:
        if len(values):
            data, sizes = pack_blocks(values, self._percentile)
            self._stream.write(data)
            self._block_sizes.append(sizes)


class TokenReader:
    """Random-access token file reader. It does not require Spark, so training loops can use it."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = source.size() - footer_size
        footer = (
            source.read_at(footer_size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        self.n_tokens, self.n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        self._documents_at = footer_offset - self.n_documents * _DOCUMENT_DTYPE.itemsize
        self._index_at = (
            self._documents_at
            - (_count_blocks(self.n_tokens) + 1) * _OFFSET_DTYPE.itemsize
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and the ``n_documents + 1`` offsets that delimit their tokens."""
        table = self._read(self._documents_at, self.n_documents, _DOCUMENT_DTYPE)
        return pa.array(table["doc_id"].copy(), mask=~table["has_id"]), offsets(
            table["n_tokens"]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"tokens {start} to {stop} are not among the file's {self.n_tokens}"
            )
        if start == stop:
            return np.empty(0, np.uint32)
        first_block, n_skipped = divmod(start, BLOCK_SIZE)
        n_blocks = _count_blocks(stop) - first_block
        index = self._read(
            self._index_at + first_block * _OFFSET_DTYPE.itemsize,
            n_blocks + 1,
            _OFFSET_DTYPE,
        )
        data = self._read(index[0], index[-1] - index[0], np.dtype(np.uint8))
        return unpack_blocks(data, index[:-1] - index[0])[
            n_skipped : n_skipped + stop - start
        ]

    def _read(self, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(int(count) * dtype.itemsize, int(offset)), dtype
        )


def _count_blocks(n_tokens: int) -> int:
    return (n_tokens + BLOCK_SIZE - 1) // BLOCK_SIZE
