"""Forward and backward passes of a small bidirectional LSTM that scores tags per character.

The model must process every character of a corpus on CPUs, so it uses hard-sigmoid gates and a
clipped cell state, which cost a tenth as much as smooth activations. The batch dimension is last,
making each step a few long vector operations. Both directions are computed together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class BiLSTM(NamedTuple):
    """Model weights. ``gates`` maps ``[input, hidden, 1]`` to three gates and a cell candidate."""

    embedding: np.ndarray  # (embed_dim, symbol)
    gates: np.ndarray  # (direction, 4 * hidden, embed_dim + hidden + 1)
    readout: np.ndarray  # (direction, tag, hidden + 1)

    @classmethod
    def random(
        cls,
        n_symbols: int,
        embed_dim: int,
        hidden: int,
        n_tags: int,
        rng: np.random.Generator,
    ) -> BiLSTM:
        """Initialize random weights, with 0.5 input/output gate biases and varied forget biases."""
        gates = rng.normal(0, 0.08, (2, 4, hidden, embed_dim + hidden + 1))
        gates[:, (0, 2), :, -1] = 0.5
        gates[:, 1, :, -1] = np.linspace(0.4, 0.95, hidden)
        weights = (
            rng.normal(0, 0.7, (embed_dim, n_symbols)),
            gates.reshape(2, 4 * hidden, -1),
            rng.normal(0, 0.3, (2, n_tags, hidden + 1)),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def scores(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return emission scores ``[step, tag, sequence]`` for ``symbols[step, sequence]``.

        If ``tape`` is given, each step's activations are appended to it for backpropagation.
        """
        (steps, batch_size), embed_dim = symbols.shape, len(self.embedding)
        state = np.zeros((2, self.gates.shape[2], batch_size), self.gates.dtype)
        state[:, -1] = 1
        cell = np.zeros_like(state[:, embed_dim:-1])
        gates = np.empty((2, 4, *cell.shape[1:]), cell.dtype)
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        scores = np.zeros((steps, self.readout.shape[1], batch_size), cell.dtype)
        for step in range(steps):
            for direction, pos in enumerate((step, -1 - step)):
                self.embedding.take(
                    symbols[pos], axis=1, out=state[direction, :embed_dim], mode="clip"
                )
            step_inputs = () if tape is None else (state.copy(), cell.copy())
            np.matmul(self.gates, state, out=gates.reshape(2, -1, batch_size))
            gates[:, :3].clip(0, 1, out=gates[:, :3])
            candidate.clip(-1, 1, out=candidate)
            cell *= forget_gate
            cell += input_gate * candidate
            cell.clip(-1, 1, out=cell)
            np.multiply(output_gate, cell, out=state[:, embed_dim:-1])
            forward, backward = self.readout @ state[:, embed_dim:]
            scores[step] += forward
            scores[-1 - step] += backward
            if tape is not None:
                tape.append(
                    (
                        *step_inputs,
                        gates.copy(),
                        cell.copy(),
                        state[:, embed_dim:].copy(),
                    )
                )
        return scores

    def gradients(
        self, symbols: np.ndarray, tape: list, grad_scores: np.ndarray
    ) -> BiLSTM:
        """Backpropagate through time, given the gradient of the loss w.r.t. :meth:`scores`."""
        embed_dim = len(self.embedding)
        batch_size = symbols.shape[1]
        states, prev_cells, gates, cells, outputs = map(np.array, zip(*tape))
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
        grad_logits = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_outputs = self.readout.mT[:, :-1] @ grad_logits
        # Product rule: start from the factor each gate multiplies. Clipped values get no gradient.
        grad_gates = np.stack([candidate, prev_cells, cells, input_gate], axis=2)
        grad_gates *= (np.abs(gates) < 1) & (gates != 0)
        unclipped = np.abs(cells) < 1
        recurrent = self.gates.mT[:, embed_dim:-1].copy()
        grad_hidden = grad_cell = 0
        for step in reversed(range(len(tape))):
            grad_hidden = grad_hidden + grad_outputs[step]
            grad_cell = (grad_cell + grad_hidden * output_gate[step]) * unclipped[step]
            grad_gates[step] *= np.array(
                [grad_cell, grad_cell, grad_hidden, grad_cell]
            ).swapaxes(0, 1)
            grad_hidden = recurrent @ grad_gates[step].reshape(2, -1, batch_size)
            grad_cell = grad_cell * forget_gate[step]

        grad_gates = grad_gates.reshape(len(tape), 2, -1, batch_size)
        grad_inputs = self.gates.mT[:, :embed_dim] @ grad_gates
        grad_embedded = (
            (grad_inputs[:, 0] + grad_inputs[::-1, 1])
            .swapaxes(0, 1)
            .reshape(embed_dim, -1)
        )
        n_symbols = self.embedding.shape[1]
        return BiLSTM(
            np.array(
                [np.bincount(symbols.ravel(), row, n_symbols) for row in grad_embedded]
            ),
            (grad_gates @ states.mT).sum(axis=0),
            (grad_logits @ outputs.mT).sum(axis=0),
        )
