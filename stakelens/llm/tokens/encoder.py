"""Encode text columns with the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stakelens.llm.batches import offsets

# Words are encoded in batches of this size, joined by a Unicode noncharacter with its own token id.
_WORDS_PER_CALL = 200
_WORD_SEPARATOR = "\U0010ffff"
# Token ids are cached for the first N distinct words seen, which will include the frequent ones.
_WORD_CACHE_SIZE = 1_000_000


class TextEncoder:
    """Encodes texts as lists of token ids, appending ``end_id`` but no other special tokens.

    Set ``by_word`` only for a tokenizer that splits on whitespace and discards it. A text's ids are
    then the concatenated ids of its words, so each distinct word is encoded only once, which is
    several times faster. The vocabulary is serialized with the encoder, so executors do not need
    the tokenizer file.
    """

    def __init__(self, tokenizer_file: str | Path, end_id: int, by_word: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        self._by_word = by_word
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        ids, text_offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        ids_with_eos = np.insert(ids, text_offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(
            text_offsets + np.arange(len(text_offsets)), ids_with_eos
        )

    @cached_property
    def _plain(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _with_joiner(self) -> Tokenizer:
        return self._load(_WORD_SEPARATOR)

    def _load(self, *extra_tokens: str) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_tokens(list(extra_tokens))
        return tokenizer

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _encode(self._plain, texts.to_pylist())

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        ids, word_offsets = self._encode_words(dict_encoded.dictionary[n_cached:])
        token_lookup = pa.concat_arrays(
            [self._word_ids, pa.ListArray.from_arrays(word_offsets, ids)]
        )
        self._words = dict_encoded.dictionary[:_WORD_CACHE_SIZE]
        self._word_ids = token_lookup[:_WORD_CACHE_SIZE]
        word_tokens = token_lookup.take(dict_encoded.indices[n_cached:])
        return (
            word_tokens.values.to_numpy(),
            word_tokens.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if pc.match_substring(words, _WORD_SEPARATOR).true_count:
            return self._encode_whole(words)
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids, _ = _encode(
            self._with_joiner,
            [_WORD_SEPARATOR.join(batch) + _WORD_SEPARATOR for batch in batches],
        )
        sep_indices = np.flatnonzero(
            ids == self._with_joiner.token_to_id(_WORD_SEPARATOR)
        )
        return np.delete(ids, sep_indices), np.append(
            0, sep_indices - np.arange(len(sep_indices))
        )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and the offsets that delimit each text."""
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain(*ids), np.uint32), offsets(list(map(len, ids)))
