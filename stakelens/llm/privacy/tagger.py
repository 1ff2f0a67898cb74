"""A character-level BiLSTM-CRF tagger (Lample et al., 2016).

Texts are split into overlapping windows and scored in large batches. Each character is scored by
the window that has a full margin of context on both sides of it. A single best path is then decoded
over the whole text, so spans crossing a window boundary are neither split nor duplicated.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from stakelens.llm.adam import Adam
from stakelens.llm.batches import offsets, concat_ranges, slice_by_offsets
from stakelens.llm.privacy.crf import ViterbiDecoder, loss_and_gradients
from stakelens.llm.privacy.lstm import BiLSTM
from stakelens.llm.privacy.patterns import Span

# Each window scores STRIDE characters, with MARGIN characters of context on each side.
STRIDE, MARGIN = 320, 32
_INFERENCE_BATCH_SIZE = 900
# The vocabulary is the ASCII codes, with 0 for padding, followed by three fallback classes.
_SMALL_LETTER, _CAPITAL, _OTHER = 128, 129, 130
_EMBEDDING_WIDTH = 7
_TRAIN_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


def _encode_char(character: str) -> int:
    if character.isdecimal():
        return ord("0")
    if "\0" < character <= "\x7f":
        return ord(character)
    return (
        _CAPITAL
        if character.isupper()
        else _SMALL_LETTER if character.isalpha() else _OTHER
    )


_CHAR_TO_SYMBOL = np.array(
    [_encode_char(chr(code)) for code in range(0x10000)], np.uint8
)


@dataclass(frozen=True)
class Tagger:
    """A BIO tagger: tag ``2k + 1`` begins a span of ``kinds[k]`` and ``2k + 2`` continues it."""

    kinds: tuple[str, ...]
    network: BiLSTM
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        examples: Sequence[tuple[str, Iterable[Span]]],
        hidden: int = 12,
        steps: int = 600,
        seed: int = 0,
    ) -> Tagger:
        """Train on short texts and their spans, which may extend past the text boundaries.

        If no example has a span, the resulting tagger predicts no spans.
        """
        kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
        n_tags = 2 * len(kinds) + 1
        rng = np.random.default_rng(seed)
        network = BiLSTM.random(_OTHER + 1, _EMBEDDING_WIDTH, hidden, n_tags, rng)
        tagger = cls(kinds, network, np.zeros((n_tags, n_tags), np.float32))
        if kinds:
            tagger._fit(*tagger._as_arrays(examples), steps, rng)
        return tagger

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict spans for each text independently, sorted by start offset."""
        if not self.kinds:
            return [[] for _ in texts]
        batches = slice_by_offsets(
            offsets(list(map(_count_windows, texts))), _INFERENCE_BATCH_SIZE
        )
        return [
            spans for batch in batches for spans in self._find_together(texts[batch])
        ]

    def _find_together(self, texts: Sequence[str]) -> list[list[Span]]:
        windows = np.concatenate(list(map(_build_windows, texts)))
        decoder = ViterbiDecoder(self.transitions)
        scores, gains = self._score(windows, decoder)
        text_offsets = offsets(list(map(_count_windows, texts))) * STRIDE
        segments = [
            (offset + start, stop - start)
            for text, offset in zip(texts, text_offsets.tolist())
            for start, stop in decoder.open_stretches(
                gains[offset : offset + len(text)]
            )
        ]
        starts, lengths = np.array(segments, np.int64).reshape(-1, 2).T
        positions = concat_ranges(starts, lengths)
        window, step = np.divmod(positions, STRIDE)
        tags = decoder.best_path(scores[step, :, window], lengths)
        spans_by_text = [[] for _ in texts]
        for kind_idx, idx, length in _tags_to_spans(tags, lengths).tolist():
            text_idx = text_offsets.searchsorted(positions[idx], "right") - 1
            start = int(positions[idx] - text_offsets[text_idx])
            spans_by_text[text_idx].append(
                Span(self.kinds[kind_idx], start, start + length)
            )
        return spans_by_text

    def _score(
        self, windows: np.ndarray, decoder: ViterbiDecoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``scores[step, tag, window]`` and the flattened gains, excluding the margins."""
        scores = np.empty((STRIDE, len(self.transitions), len(windows)), np.float32)
        gains = np.empty((len(windows), STRIDE), np.float32)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            trimmed = self.network.scores(windows[batch].T.astype(np.intp, "C"))[
                MARGIN:-MARGIN
            ]
            scores[..., batch], gains[batch] = trimmed, decoder.gains(trimmed).T
        return scores, gains.ravel()

    def _as_arrays(self, examples: Sequence[tuple[str, Iterable[Span]]]) -> np.ndarray:
        """Encode symbols and tags as padded ``[step, example]`` arrays; texts start at step 1."""
        steps = max(len(text) for text, _ in examples) + 2
        symbols, tags = arrays = np.zeros((2, steps, len(examples)), np.uint8)
        for example_idx, (text, spans) in enumerate(examples):
            symbols[1 : len(text) + 1, example_idx] = _encode_text(text)
            example_tags = tags[1 : len(text) + 1, example_idx]
            for kind, start, end in spans:
                example_tags[max(start, 0) : max(end, 0)] = (
                    2 * self.kinds.index(kind) + 2
                )
                if 0 <= start < min(end, len(text)):
                    example_tags[start] -= 1
        return arrays

    def _fit(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        optimizer = Adam([*self.network, self.transitions], _LEARNING_RATE, steps)
        for _ in range(steps):
            indices = rng.integers(symbols.shape[1], size=_TRAIN_BATCH_SIZE)
            tape = []
            batch = symbols[:, indices].astype(np.intp, order="C")
            scores = self.network.scores(batch, tape)
            _, grad_scores, grad_transitions = loss_and_gradients(
                scores, self.transitions, tags[:, indices]
            )
            gradients = [
                *self.network.gradients(batch, tape, grad_scores),
                grad_transitions,
            ]
            # Recurrent gradients can spike, so normalize them by their global norm.
            grad_norm = (
                np.sqrt(sum(np.vdot(gradient, gradient) for gradient in gradients))
                + 1e-9
            )
            optimizer.step([gradient / grad_norm for gradient in gradients])


def _tags_to_spans(tags: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Convert the tags of concatenated segments to one ``(kind, start, length)`` row per span."""
    kinds = (tags - 1) // 2
    is_start = (tags % 2 == 1) | (np.diff(kinds, prepend=-2) != 0)
    is_start[offsets(lengths)[:-1]] = True
    starts = np.flatnonzero(is_start)
    spans = np.column_stack([kinds[starts], starts, np.diff(starts, append=len(tags))])
    return spans[tags[starts] > 0]


def _encode_text(text: str) -> np.ndarray:
    return _CHAR_TO_SYMBOL.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


def _count_windows(text: str) -> int:
    return max(1, math.ceil(len(text) / STRIDE))


def _build_windows(text: str) -> np.ndarray:
    n_windows = _count_windows(text)
    padded = np.zeros(n_windows * STRIDE + 2 * MARGIN, np.uint8)
    padded[MARGIN : MARGIN + len(text)] = _encode_text(text)
    return np.ndarray(
        (n_windows, STRIDE + 2 * MARGIN), np.uint8, padded, strides=(STRIDE, 1)
    )
