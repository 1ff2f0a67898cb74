"""Similarity search between two blocks of vectors using collision-counting LSH.

When projected onto a random Gaussian direction, the difference between two unit vectors at distance
``d`` is normally distributed with standard deviation ``d``. A vector *collides* with a query if its
projection falls in a window centred on the query's projection (Huang et al., 2015). Across many
projections, a pair's collision count is binomial: high for similar pairs and low otherwise. Exact
cosine similarity is computed only for pairs that reach a minimum collision count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from stakelens.llm.binomial import critical_count

# Window half-width, as a multiple of the maximum matching distance. A pair at that distance
# collides in 87% of projections; an unrelated pair collides in 17% at a threshold of 0.98.
_HALF_WINDOW = 1.5
# Allows for floating-point error when only identical directions match (min_cosine = 1).
_ROUNDING_TOLERANCE = 1e-7
_MAX_BATCH_ELEMENTS = 1 << 18


@dataclass(frozen=True)
class CollisionTest:
    """Collision-count filter for candidate pairs.

    The false negative rate is at most ``miss`` at ``min_cosine``, and lower for more similar pairs.
    """

    min_cosine: float
    n_projections: int
    miss: float
    seed: int

    @property
    def half_window(self) -> float:
        """Maximum distance from the query's projection that counts as a collision."""
        return _HALF_WINDOW * math.sqrt(2 - 2 * self.min_cosine) + _ROUNDING_TOLERANCE

    def min_count(self) -> int:
        """Return the highest collision threshold that meets the target recall at ``min_cosine``."""
        collision_prob = math.erf(_HALF_WINDOW / math.sqrt(2))
        return critical_count(self.n_projections, collision_prob, self.miss) + 1

    def count(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the collision count matrix ``counts[query, target]``.

        Each projection is sorted so that a window corresponds to a range of ranks.
        """
        directions = np.random.default_rng([self.seed, 0]).normal(
            size=(self.n_projections, queries.shape[1])
        )
        centres, projections = (
            directions @ v.T / np.linalg.norm(v, axis=1) for v in (queries, targets)
        )
        rank_dtype = np.min_scalar_type(len(targets))
        counts = np.zeros(
            (len(queries), len(targets)), np.min_scalar_type(self.n_projections)
        )
        for centre, projection in zip(centres, projections):
            order = np.argsort(projection)
            ranks = np.empty(len(order), rank_dtype)
            ranks[order] = np.arange(len(order))
            low = (
                projection[order]
                .searchsorted(centre - self.half_window)
                .astype(rank_dtype)
            )
            high = (
                projection[order]
                .searchsorted(centre + self.half_window, "right")
                .astype(rank_dtype)
            )
            # Unsigned ranks below the window wrap around, so one comparison checks both bounds.
            counts += ranks - low[:, None] < (high - low)[:, None]
        return counts

    def verify(
        self, queries: np.ndarray, targets: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of candidates that meet the cosine threshold."""
        rows, columns = np.nonzero(candidates)
        dot_products = np.empty(len(rows))
        batch_size = max(1, _MAX_BATCH_ELEMENTS // queries.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            dot_products[batch] = np.vecdot(
                queries[rows[batch]], targets[columns[batch]]
            )
        sq_norm_products = (
            np.vecdot(queries, queries)[rows] * np.vecdot(targets, targets)[columns]
        )
        is_match = dot_products / np.sqrt(sq_norm_products) >= self.min_cosine
        return rows[is_match], columns[is_match]
