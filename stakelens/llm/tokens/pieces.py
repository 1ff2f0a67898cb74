"""SentencePiece encoding with each piece's byte offsets in the original text.

Text is normalised by :mod:`stakelens.llm.tokens.normalizer`, which tracks the source offset of
every byte. The sentencepiece library then tokenises the result with its own normalisation disabled,
and the piece boundaries are mapped back to source offsets.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property
from io import BytesIO
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from stakelens.llm.batches import add_columns_by_row, offsets
from stakelens.llm.tables import sanitize_text
from stakelens.llm.tokens.normalizer import CharacterMap, Normalizer

# Protobuf field numbers in a model file, one line per message: model, piece, trainer spec
# and normaliser spec.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADD_DUMMY_SPACE = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
# Piece types, protobuf wire types, and the byte sizes of the fixed-width wire types.
_USER_DEFINED, _BYTE = 4, 6
_NUMBER, _DELIMITED = 0, 2
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class PieceModel:
    """A SentencePiece model, serialised with tasks so executors do not need the model file."""

    def __init__(self, serialized: bytes):
        model = _fields(serialized)
        pieces = [_parse_singular_fields(piece) for piece in model[_PIECES]]
        normalizer_spec = _parse_singular_fields(b"".join(model[_NORMALIZER]))
        protected = [
            p[_PIECE_TEXT] for p in pieces if p.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        self.normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b""), protected),
            add_dummy_space=bool(normalizer_spec.get(_ADD_DUMMY_SPACE, True)),
            remove_extra_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
            escape_spaces=bool(normalizer_spec.get(_ESCAPE_SPACES, True)),
            space_as_suffix=bool(
                _parse_singular_fields(b"".join(model[_TRAINER])).get(_SPACE_AS_SUFFIX)
            ),
        )
        self._piece_sizes = np.array(
            [1 if p.get(_PIECE_TYPE) == _BYTE else len(p[_PIECE_TEXT]) for p in pieces],
            np.int32,
        )
        self._serialized = serialized

    @classmethod
    def load(cls, model_file: str | Path) -> PieceModel:
        """Read a ``.model`` file."""
        return cls(Path(model_file).read_bytes())

    def encode(
        self, text: bytes, add_ends: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 text into ``n`` token ids and their ``n + 1`` boundary byte offsets."""
        normalized, source_offsets = self.normalizer.normalize(text)
        ids = np.array(self._cutter.encode(normalized), np.int32)
        sizes = self._piece_sizes[ids]
        if len(unk_indices := np.flatnonzero(ids == self._cutter.unk_id())):
            pieces = self._cutter.encode(normalized.decode(), out_type=str)
            sizes[unk_indices] = [len(pieces[i].encode()) for i in unk_indices]
        bounds = source_offsets[offsets(sizes)].astype(np.int32)
        bos, eos = (
            np.array([token_id] if add_ends and token_id >= 0 else [], np.int32)
            for token_id in (self._cutter.bos_id(), self._cutter.eos_id())
        )
        return (
            np.concatenate([bos, ids, eos]),
            np.concatenate(
                [bounds[:1].repeat(len(bos)), bounds, bounds[-1:].repeat(len(eos))]
            ),
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping BOS, EOS and out-of-range ids."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._piece_sizes))]
        return (
            self._decoder.decode(valid_ids.astype(np.int32).tolist())
            if len(valid_ids)
            else ""
        )

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name]
            for name in ("normalizer", "_piece_sizes", "_serialized")
        }

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _cutter(self) -> SentencePieceProcessor:
        """The tokeniser with normalisation off; appended protobuf fields override earlier ones."""
        spec = bytes([_CHARACTER_MAP << 3 | _DELIMITED, 0])
        for field_number in (_ADD_DUMMY_SPACE, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES):
            spec += bytes([field_number << 3 | _NUMBER, False])
        override = bytes([_NORMALIZER << 3 | _DELIMITED, len(spec)]) + spec
        return SentencePieceProcessor(model_proto=self._serialized + override)


def encode_pieces(
    docs: DataFrame, model: PieceModel, add_ends: bool = True
) -> DataFrame:
    """Add ``ids`` and ``offsets``: piece ``i`` spans bytes ``offsets[i]`` to ``offsets[i + 1]``.

    The ids match the sentencepiece library's, with no truncation. BOS, EOS and a dummy space have
    empty spans. When one character or rule produces several pieces, its bytes are assigned to the
    last. Null text is treated as empty and yields only BOS and EOS. Only the text column is read,
    so document ids and other columns are unconstrained. Empty input returns an empty DataFrame.
    """
    schema = "ids array<int>, offsets array<int>"
    return add_columns_by_row(
        docs,
        [sanitize_text().cast("binary")],
        schema,
        lambda text: model.encode(text, add_ends),
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null arrays count as empty; null ids are skipped."""
    return add_columns_by_row(
        encoded, ["ids"], "decoded string", lambda ids: (model.decode(ids),)
    )


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        value = _WIRE_TYPE_SIZES.get(wire_type) or _read_varint(stream)
        fields[field_number].append(
            value if wire_type == _NUMBER else stream.read(value)
        )
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _read_varint(stream: BytesIO) -> int:
    has_more, low_bits = divmod(stream.read(1)[0], 128)
    return low_bits + 128 * _read_varint(stream) if has_more else low_bits
