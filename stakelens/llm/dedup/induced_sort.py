"""External-memory suffix array and longest common prefix (LCP) construction by induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), inducing the LCP array as in Fischer (2011) and
using a priority queue for the suffix array as in Bingmann, Fischer and Osipov (2013). A suffix is
*L-type* (``falling``) if it is greater than the next suffix and *S-type* (``rising``) otherwise. An
*LMS* suffix (leftmost S-type, ``valley``) is an S-type suffix preceded by an L-type one. Given the
sorted LMS suffixes, an ascending pass sorts all L-type suffixes and a descending pass sorts all
S-type suffixes. The LMS suffixes are sorted by naming the LMS substrings and recursively sorting
the suffixes of the reduced string.

All arrays and queues are allocated from a :class:`Workspace` and processed in blocks, so memory
usage does not grow with the text. Queues use bulk I/O; symbols are read from memory-mapped files.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stakelens.llm.dedup.external import SuffixQueue, Workspace, index_type

MAX_LCP = np.iinfo(np.uint16).max - 1
# Maximum number of suffixes that an induction pass pops from its queue at once.
_BATCH_SIZE = 1 << 14
# In a run of one symbol, each suffix depends on the next, so input such as a repeated word produces
# tiny batches. Up to this batch size, a scalar loop is faster than the vectorized path.
_FEW = 12


class SuffixArray(NamedTuple):
    """Suffix array with LCP values. ``common[i]`` is the LCP of entries ``i - 1`` and ``i``.

    ``common`` is one element longer than ``positions`` and is 0 at both ends.
    """

    positions: np.ndarray
    common: np.ndarray

    def reversed(self) -> SuffixArray:
        """Return a view of the suffixes in reverse order."""
        return SuffixArray(self.positions[::-1], self.common[::-1])


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, limit: int, workspace: Workspace
) -> SuffixArray:
    """Build the suffix array of ``text``, with LCP values capped at ``limit``.

    All symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if len(text) == 1:
        return SuffixArray(np.zeros(1, np.int64), np.zeros(2, np.uint16))
    level = _RecursionLevel(text, alphabet_size, limit, workspace)
    names, n_names = level.name_stretches()
    if n_names < len(names):
        reduced_sa = sort_suffixes(names, n_names, limit, workspace)
    else:
        reduced_sa = level.new_list(n_names)
        for block in workspace.blocks(n_names):
            reduced_sa.positions[names[block]] = np.arange(block.start, block.stop)
    return level.induce(level.sorted_valleys(reduced_sa), limit)


class _SuffixTypeCounts:
    """Suffix count and longest leading run per first symbol, for one suffix type."""

    def __init__(self, alphabet_size: int, workspace: Workspace):
        self.count = workspace.zeros(alphabet_size, np.int64)
        self.longest_run = workspace.zeros(alphabet_size, np.uint16)
        self.total = 0

    def add(
        self, symbols: np.ndarray, counts: np.ndarray, run_lengths: np.ndarray
    ) -> None:
        np.add.at(self.count, symbols, counts)
        np.maximum.at(self.longest_run, symbols, run_lengths)
        self.total += int(counts.sum())


class _RecursionLevel:
    """The text and suffix types for one level of the SA-IS recursion."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, limit: int, workspace: Workspace
    ):
        self.text = text
        self.alphabet = alphabet_size
        self.limit = limit
        self.workspace = workspace
        self.index = index_type(len(text))
        self.rises = workspace.zeros(len(text), bool)
        self.falling, self.rising, self.valley = (
            _SuffixTypeCounts(alphabet_size, workspace) for _ in range(3)
        )
        self.valleys = self._classify()

    def new_list(self, size: int) -> SuffixArray:
        zeros = self.workspace.zeros
        return SuffixArray(zeros(size, self.index), zeros(size + 1, np.uint16))

    def induce(self, lms_suffixes: SuffixArray, limit: int) -> SuffixArray:
        """Induce the order of all suffixes. The sort is only partial if the input is unsorted."""
        l_suffixes = _InductionPass(self, self.falling, self.valley, limit).run(
            lms_suffixes
        )
        return (
            _InductionPass(self, self.rising, self.falling, limit)
            .run(l_suffixes.reversed())
            .reversed()
        )

    def name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the name (dense rank) of each LMS substring and the number of distinct names."""
        lms_positions = self.valleys
        workspace = self.workspace
        unsorted_lms = SuffixArray(
            lms_positions, workspace.zeros(len(lms_positions) + 1, np.uint16)
        )
        substring_order = self.induce(unsorted_lms, limit=0).positions
        # LMS positions are never adjacent, so position // 2 is a unique key.
        lms_lookup = workspace.zeros(len(self.text) // 2 + 1, self.index)
        for block in workspace.blocks(len(lms_positions)):
            lms_lookup[lms_positions[block] // 2] = np.arange(block.start, block.stop)

        names = workspace.zeros(
            len(lms_positions), np.min_scalar_type(len(lms_positions))
        )
        prev_idx = len(lms_positions) - 1
        for block in workspace.blocks(len(substring_order) - 1):
            positions = substring_order[1:][block].astype(np.intp)
            positions = positions.compress(
                self.rises[positions] > self.rises[positions - 1]
            )
            lms_idx = np.append(prev_idx, lms_lookup[positions // 2])
            starts = lms_positions[lms_idx]
            sizes = lms_positions.take(lms_idx + 1, mode="clip") - starts + 1
            compare_limits = np.where(sizes[1:] == sizes[:-1], sizes[1:], 0)
            differs = self._compare(starts[:-1], starts[1:], compare_limits) < sizes[1:]
            names[lms_idx[1:]] = int(names[prev_idx]) + np.cumsum(differs)
            prev_idx = lms_idx[-1]
        return names, int(names[prev_idx]) + 1

    def sorted_valleys(self, reduced_sa: SuffixArray) -> SuffixArray:
        """Map the reduced suffix array to sorted LMS suffixes, with LCPs in text symbols."""
        lms_positions = self.valleys
        result = self.new_list(len(self.valleys))
        result.positions[0] = lms_positions[-1]
        for predecessors in self.workspace.blocks(len(lms_positions) - 1):
            block = slice(predecessors.start + 1, predecessors.stop + 1)
            result.positions[block] = lms_positions[reduced_sa.positions[block]]
            left = lms_positions[
                reduced_sa.positions[predecessors] + reduced_sa.common[block]
            ]
            right = lms_positions[
                reduced_sa.positions[block] + reduced_sa.common[block]
            ]
            known_lcp = np.minimum(right - result.positions[block], self.limit)
            result.common[block] = known_lcp + self._compare(
                left, right, self.limit - known_lcp
            )
        return result

    def _classify(self) -> np.ndarray:
        """Classify suffixes by type and return the LMS positions.

        Scans runs of equal symbols from right to left, populating ``rises`` and the type counts.
        """
        text, size = self.text, len(self.text)
        lms_positions = self.workspace.zeros(size // 2, self.index)
        next_run_start = size
        for block in reversed(self.workspace.blocks(size)):
            chunk = text[block]
            starts = block.start + np.flatnonzero(
                np.append(True, chunk[1:] != chunk[:-1])
            )
            run_continues = block.stop < size and text[block.stop] == chunk[-1]
            stops = np.append(
                starts[1:], next_run_start if run_continues else block.stop
            )
            next_run_start = stops[0]
            symbols = text[starts]
            counts = np.diff(starts, append=block.stop)
            lengths = np.minimum(stops - starts, self.limit).astype(np.uint16)
            is_s_type = symbols <= text.take(stops, mode="clip")
            self.rises[block] = np.repeat(is_s_type, counts)
            for type_counts, mask in (
                (self.rising, is_s_type),
                (self.falling, ~is_s_type),
            ):
                indices = np.flatnonzero(mask)
                type_counts.add(symbols[indices], counts[indices], lengths[indices])
            lms_runs = np.flatnonzero(is_s_type & (text[starts - 1] > symbols))
            self.valley.add(
                symbols[lms_runs], np.ones(len(lms_runs), np.int64), lengths[lms_runs]
            )
            lms_positions[len(lms_positions) - self.valley.total :][: len(lms_runs)] = (
                starts[lms_runs]
            )
        return lms_positions[len(lms_positions) - self.valley.total :]

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of each pair of text positions, capped at that pair's limit."""
        lcp = limits.copy()
        active, n_compared = np.flatnonzero(limits), 0
        while len(active):
            # Compare more symbols per iteration as the number of active pairs shrinks.
            offsets = np.arange(
                n_compared,
                n_compared + max(1, min(n_compared, _BATCH_SIZE // len(active))),
            )[:, None]
            left_symbols, right_symbols = (
                self.text.take(pos[active] + offsets, mode="clip")
                for pos in (left, right)
            )
            n_matched = n_compared + np.logical_and.accumulate(
                left_symbols == right_symbols
            ).sum(axis=0)
            n_compared += len(offsets)
            lcp[active] = np.minimum(n_matched, limits[active])
            active = active[
                np.flatnonzero(
                    (n_matched == n_compared) & (n_compared < limits[active])
                )
            ]
        return lcp


class _InductionPass:
    """One induction pass: pop suffixes in order and push predecessors of the ``induced`` type.

    Within a bucket (suffixes with the same first symbol), induced suffixes come first, in push
    order, followed by the seeds, so a suffix's rank is known when it is pushed. The LCP of two
    consecutive pushes to a bucket is one plus the minimum LCP popped between them. A ``limit`` of 0
    skips LCP computation.
    """

    def __init__(
        self,
        level: _RecursionLevel,
        induced: _SuffixTypeCounts,
        seeds: _SuffixTypeCounts,
        limit: int,
    ):
        self.level = level
        self.induced = induced
        self.seeds = seeds
        self.limit = limit
        self.downwards = induced is level.rising
        workspace = level.workspace
        self.queue = SuffixQueue(induced.total + seeds.total, level.index, workspace)
        self.next_rank = workspace.zeros(level.alphabet, np.int64)
        # Logical timestamps (popped rank + 1): last_push tracks the latest push for each symbol,
        # and last_seen tracks the latest pop for each LCP value.
        self.last_push = workspace.zeros(level.alphabet, np.int64)
        self.last_seen = np.zeros(limit + 1, np.int64)

    def run(self, seeds: SuffixArray) -> SuffixArray:
        """Return sorted L-type suffixes if ascending, or all suffixes in reverse if descending."""
        level = self.level
        self._lay_out_ranks()
        self._push_seeds(seeds)
        if self.downwards:
            # The sentinel suffix is the smallest and has no successor to induce it.
            sentinel = np.array([len(level.text) - 1])
            self.queue.push(sentinel, sentinel, np.zeros(1, np.uint16))
        result = level.new_list(
            len(level.text) if self.downwards else self.induced.total
        )
        size = 0
        for first_rank, positions, lcp in self.queue.drain(_BATCH_SIZE):
            positions = positions.astype(np.intp)
            push = (
                self._push_one_by_one
                if len(positions) <= _FEW
                else self._push_predecessors
            )
            push(first_rank, positions, lcp)
            if not self.downwards:
                l_type_idx = (~level.rises[positions]).nonzero()[0]
                positions = positions[l_type_idx]
                lcp = lcp[l_type_idx]
            result.positions[size : size + len(positions)] = positions
            result.common[size : size + len(positions)] = lcp
            size += len(positions)
        return result

    def _lay_out_ranks(self) -> None:
        scan_order = slice(None, None, -1 if self.downwards else 1)
        offset = 0
        for block in self.level.workspace.blocks(self.level.alphabet):
            sizes = (
                self.induced.count[scan_order][block]
                + self.seeds.count[scan_order][block]
            )
            self.next_rank[scan_order][block] = offset + np.cumsum(sizes) - sizes
            offset += sizes.sum()

    def _push_seeds(self, seeds: SuffixArray) -> None:
        seed_counts = self.level.workspace.zeros(self.level.alphabet, np.int64)
        for block in self.level.workspace.blocks(len(seeds.positions)):
            positions = seeds.positions[block]
            order, symbols, heads, offsets = _assign_bucket_ranks(
                self.level.text[positions], seed_counts
            )
            lcp = seeds.common[block][order]
            # A bucket's first seed follows its last induced suffix; they share only a leading run.
            first_seeds = heads[offsets[heads] == 0]
            lcp[first_seeds] = np.minimum(
                self.induced.longest_run[symbols[first_seeds]],
                self.seeds.longest_run[symbols[first_seeds]],
            )
            ranks = self.next_rank[symbols] + self.induced.count[symbols] + offsets
            self.queue.push(ranks, positions[order], lcp)

    def _push_one_by_one(
        self, first_rank: int, positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        popped = zip(positions.tolist(), lcp.tolist())
        for timestamp, (position, min_lcp) in enumerate(popped, first_rank + 1):
            self.last_seen[min(min_lcp, self.limit)] = timestamp
            if position and self.level.rises.item(position - 1) == self.downwards:
                symbol = self.level.text.item(position - 1)
                rank = self.next_rank.item(symbol)
                pushed_at = self.last_push.item(symbol)
                self.next_rank[symbol], self.last_push[symbol] = rank + 1, timestamp
                if pushed_at < timestamp - 1:
                    min_lcp = int((self.last_seen > pushed_at).argmax())
                induced_lcp = min(min_lcp + 1, self.limit) if pushed_at else 0
                self.queue.push_one(rank, position - 1, induced_lcp)

    def _push_predecessors(
        self, first_rank: int, positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Vectorized equivalent of :meth:`_push_one_by_one`."""
        predecessors = positions - 1
        is_s_type = self.level.rises[predecessors]
        source_idx = (
            is_s_type & (predecessors >= 0) if self.downwards else ~is_s_type
        ).nonzero()[0]
        if len(source_idx):
            unsorted_symbols = self.level.text[predecessors[source_idx]]
            order, symbols, heads, ranks = _assign_bucket_ranks(
                unsorted_symbols, self.next_rank
            )
            source_idx = source_idx[order]
            if self.limit:
                induced_lcp = self._shared_prefixes(
                    first_rank, lcp, source_idx, symbols, heads
                )
            else:
                induced_lcp = np.zeros(len(source_idx), np.uint16)
            self.queue.push(ranks, predecessors[source_idx], induced_lcp)
        if self.limit:
            timestamps = np.arange(first_rank + 1, first_rank + len(lcp) + 1)
            np.maximum.at(self.last_seen, lcp, timestamps)

    def _shared_prefixes(
        self,
        first_rank: int,
        lcp: np.ndarray,
        source_idx: np.ndarray,
        symbols: np.ndarray,
        heads: np.ndarray,
    ) -> np.ndarray:
        """Compute the LCP of each induced suffix with the previous one pushed to its bucket."""
        min_lcp = np.empty(len(source_idx), np.uint16)
        next_lcp = np.concatenate([lcp[1:], lcp[:1]])
        min_lcp[1:] = np.minimum.reduceat(next_lcp, source_idx)[:-1]
        pushed_at = self.last_push[symbols[heads]]
        min_since_push = np.maximum.accumulate(self.last_seen).searchsorted(
            pushed_at, "right"
        )
        min_lcp[heads] = np.minimum(
            min_since_push, np.minimum.accumulate(lcp)[source_idx[heads]]
        )
        induced_lcp = np.minimum(min_lcp + 1, self.limit)
        induced_lcp[heads[pushed_at == 0]] = 0
        np.maximum.at(self.last_push, symbols, source_idx + (first_rank + 1))
        return induced_lcp


def _assign_bucket_ranks(
    symbols: np.ndarray, counters: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Stable-sort symbols and assign each the next rank in its bucket, advancing ``counters``.

    Return the sort order, the sorted symbols, each bucket's head (first index), and the ranks.
    """
    indices = np.arange(len(symbols))
    shift = len(symbols).bit_length()
    keys = symbols.astype(np.int64) << shift | indices
    keys.sort()
    symbols = keys >> shift
    is_boundary = np.ones(len(symbols) + 1, bool)
    np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
    bounds = is_boundary.nonzero()[0]
    heads = bounds[:-1]
    unique_symbols = symbols[heads]
    sizes = bounds[1:] - heads
    start_ranks = counters[unique_symbols]
    counters[unique_symbols] = start_ranks + sizes
    return (
        keys & ((1 << shift) - 1),
        symbols,
        heads,
        (start_ranks - heads).repeat(sizes) + indices,
    )
