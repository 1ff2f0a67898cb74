"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A path's score is the sum of its emission scores and the ``transitions[from, to]`` between its tags.
Tag 0 is the outside tag. It also implicitly precedes and follows every text.
"""

from __future__ import annotations

import numpy as np

from stakelens.llm.batches import offsets
from stakelens.llm.windows import find_runs


def loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients w.r.t. ``scores`` and ``transitions``.

    ``scores`` has shape ``[step, tag, sequence]`` and ``tags`` has shape ``[step, sequence]``.
    Marginals are computed with the forward-backward algorithm, rescaled at every step.
    """
    shifted = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale = np.empty_like(exp_scores[:, :1])
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scale[step] = forward[step].sum(axis=0)
        forward[step] /= scale[step]
    exp_scores /= scale
    for step in range(len(scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(np.float64)
    observed = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected = exp_transitions * (forward[:-1] @ (exp_scores * backward)[1:].mT).sum(
        axis=0
    )
    loss = (
        np.log(scale).sum() - (shifted * one_hot).sum() - (transitions * observed).sum()
    )
    return (
        loss,
        (forward * backward - one_hot).astype(scores.dtype),
        expected - observed,
    )


class ViterbiDecoder:
    """An exact Viterbi decoder that prunes positions that cannot be part of a span.

    The best path leaves tag 0 only for a run that improves its score. An upper bound on each step's
    gain, summed over the best run through that step, rules out most positions. These are fixed to
    tag 0, so the remaining segments can be decoded independently without changing the result.
    """

    def __init__(self, transitions: np.ndarray):
        self._transitions = transitions
        relative = transitions - transitions[0, 0]
        self._arrival = relative[1:, 1:].max(axis=0)
        self._both_ends = (relative[0, 1:] - self._arrival).max() + relative[
            1:, 0
        ].max()

    def gains(self, scores: np.ndarray) -> np.ndarray:
        """Return each step's maximum gain over tag 0, given ``scores[step, tag, sequence]``."""
        return (scores[:, 1:] + self._arrival[:, None]).max(axis=1) - scores[:, 0]

    def open_stretches(self, gains: np.ndarray) -> list[tuple[int, int]]:
        """Return the ``(start, stop)`` segments whose :meth:`gains` allow a nonzero tag."""
        if gains.max(initial=-np.inf) < min(0, -self._both_ends):
            return []
        cumsum = np.concatenate([[0], np.cumsum(gains, dtype=np.float64)])
        best_gain = np.maximum.accumulate(cumsum[:0:-1])[::-1] - np.minimum.accumulate(
            cumsum[:-1]
        )
        starts, stops = find_runs(best_gain + self._both_ends >= 0)
        return list(zip(starts.tolist(), stops.tolist()))

    def best_path(
        self, scores: np.ndarray, lengths: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the Viterbi path for ``scores[step, tag]``.

        If ``lengths`` is given, ``scores`` holds concatenated independent segments. They are
        decoded as one batch, since some weights produce a short candidate segment every few words.
        """
        lengths = np.array([len(scores)]) if lengths is None else lengths
        longest_first = np.argsort(-lengths)
        starts = offsets(lengths)[longest_first]
        n_active = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        best = self._transitions[0] + scores[starts]
        backpointers = np.zeros(scores.shape, np.uint8)
        for step in range(1, len(n_active)):
            idx = starts[: n_active[step]] + step
            active = best[: n_active[step]]
            candidates = active[:, :, None] + self._transitions
            backpointers[idx] = candidates.argmax(axis=1)
            active[:] = (
                candidates.max(axis=1) - active.max(axis=1, keepdims=True) + scores[idx]
            )
        tags = (best + self._transitions[:, 0]).argmax(axis=1)
        path = np.empty(len(scores), np.intp)
        for step in reversed(range(len(n_active))):
            idx = starts[: n_active[step]] + step
            current = tags[: n_active[step]]
            path[idx] = current
            current[:] = backpointers[idx, current]
        return path
