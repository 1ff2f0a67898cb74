"""Adam optimizer (Kingma and Ba, 2015), used to train this package's models."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_EPSILON = 1e-8


class Adam:
    """Updates weights in place, with cosine decay of the learning rate to zero over ``steps``."""

    def __init__(self, weights: Sequence[np.ndarray], learning_rate: float, steps: int):
        self._state = [
            (weight, np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]
        self._rate = learning_rate
        self._steps = steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Apply one gradient update and return the effective step size for each weight."""
        learning_rate = (
            self._rate * (1 + math.cos(math.pi * self._done / self._steps)) / 2
        )
        self._done += 1
        step_sizes = []
        for (weight, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            step_sizes.append(
                learning_rate
                / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**self._done)) + _EPSILON)
            )
            weight -= step_sizes[-1] * first_moment / (1 - _MEAN_DECAY**self._done)
        return step_sizes
