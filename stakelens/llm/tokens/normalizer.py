"""SentencePiece text normalisation that tracks the source offset of each output byte.

A model file stores its normalisation rules as a precompiled character map: a double-array trie over
UTF-8 bytes whose values are offsets into a replacement table. The longest matching rule is applied
at each position. Trie traversal is vectorised across all positions in the text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stakelens.llm.batches import concat_ranges

# The symbol that represents a space in pieces.
SPACE_MARK = "▁".encode()
_SPACE = ord(" ")


class CharacterMap:
    """Compiled normalisation rules. ``protected`` strings take precedence and are not rewritten."""

    def __init__(self, compiled: bytes, protected: Sequence[bytes] = ()):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit: byte label, end-of-key flag, child offset
        # and, for leaves, the value.
        self._label = units & 0x800000FF
        self._ends_key = (units >> 8 & 1).astype(bool)
        self._jump = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF

        replacements = compiled[4 + trie_size :]
        self._protected_at = {}
        for symbol in protected:
            self._protected_at[symbol] = len(replacements)
            replacements += symbol + b"\0"
        longest_first = b"|".join(
            map(re.escape, sorted(protected, key=len, reverse=True))
        )
        self._protected = re.compile(b"(?=(%b))" % longest_first) if protected else None
        self._replacements = np.frombuffer(replacements, np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rewritten bytes, plus the input offset and output size of each step.

        A step applies one rule or copies one character. ``text`` must be valid UTF-8.
        """
        data = np.frombuffer(text, np.uint8)
        is_step_start = data & 0xC0 != 0x80
        starts, lengths, targets = self._applied_rules(
            text, np.flatnonzero(is_step_start)
        )
        is_step_start[concat_ranges(starts + 1, lengths - 1)] = False
        step_starts = np.flatnonzero(is_step_start)
        sizes = np.diff(step_starts, append=len(data))
        if not len(starts):
            return data, step_starts, sizes
        has_rule = np.zeros(len(step_starts), bool)
        has_rule[np.searchsorted(step_starts, starts)] = True
        sizes[has_rule] = (
            self._terminators[np.searchsorted(self._terminators, targets)] - targets
        )
        is_replaced = np.repeat(has_rule, sizes)
        output = np.empty(len(is_replaced), np.uint8)
        output[is_replaced] = self._replacements[
            concat_ranges(targets, sizes[has_rule])
        ]
        output[~is_replaced] = np.delete(data, concat_ranges(starts, lengths))
        return output, step_starts, sizes

    def _applied_rules(
        self, text: bytes, char_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return start, length and replacement offset of the leftmost non-overlapping matches."""
        lengths, targets = self._longest_matches(text, char_offsets)
        matched = np.flatnonzero(lengths)
        starts = char_offsets[matched]
        next_match = np.searchsorted(starts, starts + lengths[matched])
        applied = np.ones(len(matched), bool)
        for match in np.flatnonzero(next_match > np.arange(1, len(matched) + 1)):
            if applied[match]:
                applied[match + 1 : next_match[match]] = False
        return starts[applied], lengths[matched[applied]], targets[matched[applied]]

    def _longest_matches(self, text: bytes, char_offsets: np.ndarray) -> np.ndarray:
        """Return the longest match's length (0 if none) and replacement offset per character."""
        data = np.frombuffer(text, np.uint8)
        lengths, targets = matches = np.zeros((2, len(char_offsets)), np.int64)
        active = np.arange(len(char_offsets) if len(self._jump) else 0)
        node = np.repeat(self._jump[:1], len(active))
        depth = 0
        while len(active):
            byte = data[char_offsets[active] + depth]
            node = node ^ byte
            has_child = self._label[node] == byte
            active, node = active[has_child], node[has_child]
            is_terminal = self._ends_key[node]
            node = node ^ self._jump[node]
            depth += 1
            lengths[active[is_terminal]] = depth
            targets[active[is_terminal]] = self._value[node[is_terminal]]
            in_bounds = char_offsets[active] + depth < len(data)
            active, node = active[in_bounds], node[in_bounds]
        for match in self._protected.finditer(text) if self._protected else ():
            char_index = np.searchsorted(char_offsets, match.start())
            matches[:, char_index] = len(match[1]), self._protected_at[match[1]]
        return matches


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's character map and whitespace options."""

    characters: CharacterMap
    add_dummy_space: bool
    remove_extra_spaces: bool
    escape_spaces: bool
    space_as_suffix: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each byte's offset in ``text``, plus the end offset."""
        output, step_starts, sizes = self.characters.rewrite(text)
        offsets = np.repeat(step_starts, sizes)
        if self.remove_extra_spaces:
            space_starts = offsets[(output == _SPACE) & np.repeat(sizes == 1, sizes)]
            step_starts = np.setdiff1d(step_starts, space_starts, assume_unique=True)
            keep_mask = ~_find_extra_spaces(output, offsets)
            output = output[keep_mask]
            offsets = offsets[keep_mask]
        if not len(step_starts):
            return b"", np.zeros(1, np.int64)

        space = SPACE_MARK if self.escape_spaces else b" "
        normalized = output.tobytes().replace(b" ", space)
        offsets = np.repeat(offsets, 1 + (len(space) - 1) * (output == _SPACE))
        add_prefix = self.add_dummy_space and not self.space_as_suffix
        normalized = space * add_prefix + normalized
        offsets = np.concatenate(
            [np.repeat(step_starts[0], len(space) * add_prefix), offsets, [len(text)]]
        )
        size = len(normalized)
        while self.remove_extra_spaces and normalized.endswith(space, 0, size):
            size -= len(space)
        normalized = normalized[:size]
        offsets = offsets[: size + 1]
        if self.add_dummy_space and self.space_as_suffix:
            return normalized + space, np.pad(offsets, (0, len(space)), "edge")
        return normalized, offsets


def _find_extra_spaces(output: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of each step's leading spaces that start the text or follow another space."""
    positions = np.arange(len(output))
    step_start = np.maximum.accumulate(
        np.where(np.diff(offsets, prepend=-1) != 0, positions, 0)
    )
    last_non_space = np.maximum.accumulate(np.where(output != _SPACE, positions, -2))
    return last_non_space < step_start - 1
