"""An ordinal quality model: cumulative-link regression (McCullagh, 1980) on hashed text features.

A text's score is the weighted sum of its features. Ordered thresholds map the score to grades:
``P(grade above the k-th) = sigmoid(score - thresholds[k])``. All grades share the weights, so the
tail probabilities never cross and every rating informs every grade boundary.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from stakelens.llm.adam import Adam
from stakelens.llm.batches import add_columns_by_row, offsets
from stakelens.llm.tables import join_lookup, sample_by_hash, stage, text_bytes

NUM_BUCKETS = 1 << 20
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-word feature names contain a space so that they can never equal a word.
_BYTE_FEATURES = np.array([xxh32_intdigest(b"byte %d" % byte) for byte in range(256)])
_REPEAT_FEATURE = xxh32_intdigest(b"repeated pairs")
# Scale up the ratio features, which vary less between texts than the binary word features.
_SHARE_SCALE = 8
_LEARNING_RATE = 0.3


def extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets and values for word presence, byte frequencies and bigram repetition.

    Word features are binary regardless of text length, so a single slur is not diluted.
    """
    words = text.lower().translate(_PUNCTUATION_TO_SPACE).split()
    word_hashes = np.sort(np.fromiter(map(xxh32_intdigest, set(words)), np.int64))
    byte_counts = np.bincount(np.frombuffer(text, np.uint8))
    seen_bytes = np.flatnonzero(byte_counts)
    repeat_ratio = (
        1 - len(set(pairwise(words))) / (len(words) - 1) if len(words) > 1 else 0
    )
    buckets = (
        np.concatenate([word_hashes, _BYTE_FEATURES[seen_bytes], [_REPEAT_FEATURE]])
        % NUM_BUCKETS
    )
    ratios = np.append(np.sqrt(byte_counts[seen_bytes] / len(text)), repeat_ratio)
    values = np.concatenate([np.ones(len(word_hashes)), _SHARE_SCALE * ratios])
    return buckets.astype(np.int32), values.astype(np.float32)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model with observed grades in ascending order and a threshold per adjacent pair."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        ratings: Sequence[int],
        sparsity: float = 0.01,
        steps: int = 200,
    ) -> OrdinalModel:
        """Fit by maximum likelihood with an L1 penalty of ``sparsity / sqrt(n)``.

        ``examples`` come from :func:`extract_features`. Thresholds are parameterized as the first
        threshold plus positive gaps, so they are ordered by construction.
        """
        grades, levels = np.unique(np.array(ratings, np.int64), return_inverse=True)
        weights = np.zeros(NUM_BUCKETS, np.float32)
        if len(grades) < 2:
            return cls(grades, np.empty(0), weights)
        penalty = sparsity / np.sqrt(len(levels))
        design = _DesignMatrix(examples, penalty)
        coefs = np.zeros(len(design.buckets))
        spacing = np.zeros(len(grades) - 1)
        optimizer = Adam([coefs, spacing], _LEARNING_RATE, steps)
        for _ in range(steps):
            grad_scores, grad_spacing = likelihood_gradients(
                design.scores(coefs), spacing, levels
            )
            step_sizes, _ = optimizer.step([design.gradient(grad_scores), grad_spacing])
            coefs -= coefs.clip(-penalty * step_sizes, penalty * step_sizes)
        weights[design.buckets] = coefs
        return cls(grades, compute_thresholds(spacing) + design.means @ coefs, weights)

    def tails(self, text: bytes) -> np.ndarray:
        """Return the text's tail probability ``P(grade >= g)`` for each grade ``g``."""
        buckets, values = extract_features(text)
        score = self.weights[buckets].astype(np.float64) @ values
        return np.append(1.0, _sigmoid(score - self.thresholds))[: len(self.grades)]


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 12_000,
    max_features: int = 6_000_000,
    **options,
) -> OrdinalModel:
    """Train on the documents that have a ``(doc_id, grade)`` row in ``ratings``.

    Documents are sampled in id hash order, up to ``max_examples`` documents or ``max_features``
    total features, whichever comes first. Ratings with nulls are ignored, and an id with multiple
    ratings uses the lowest. ``options`` are passed to :meth:`OrdinalModel.fit`.
    """
    min_grades_df = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("long").alias("grade"))
        .dropna()
    )
    sample_key = F.xxhash64("doc_id")
    matched_ratings = stage(min_grades_df.join(docs.select("doc_id"), "doc_id", "semi"))
    sampled_ratings = stage(
        sample_by_hash(matched_ratings.rows, sample_key, max_examples)
    )
    texts_df = join_lookup(
        docs.select("doc_id", "text"), sampled_ratings, ["doc_id"], "inner"
    ).distinct()
    schema = "buckets binary, values binary"
    features_df = add_columns_by_row(
        texts_df,
        [text_bytes()],
        schema,
        lambda t: tuple(map(bytes, extract_features(t))),
    )
    sample = stage(features_df.drop("text"))
    examples = []
    grades = []
    feature_budget = max_features
    for row in sample.rows.orderBy(
        sample_key, F.xxhash64("buckets", "values")
    ).toLocalIterator():
        buckets = np.frombuffer(row["buckets"], np.int32)
        feature_budget -= len(buckets)
        if feature_budget < 0 or len(examples) == max_examples:
            break
        examples.append((buckets, np.frombuffer(row["values"], np.float32)))
        grades.append(row["grade"])
    return OrdinalModel.fit(examples, grades, **options)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept``.

    ``kept`` is true if the tail probability is at least ``min_probability``. Texts are scored in
    full, with null treated as empty. Only ``text`` is read, so ids and other columns are
    unconstrained, and duplicate rows get identical scores. A model fitted on no ratings returns
    null scores and keeps every document. Empty input returns an empty DataFrame.
    """

    def grade_text(text: bytes) -> tuple[float | None, float | None, bool]:
        if not len(model.grades):
            return None, None, True
        tail_probs = model.tails(text)
        tail_prob = tail_probs[model.grades >= min_grade].max(initial=0.0)
        return (
            model.grades[0] + tail_probs[1:] @ gaps,
            tail_prob,
            bool(tail_prob >= min_probability),
        )

    gaps = np.diff(model.grades)
    schema = "expected_grade double, tail_probability double, kept boolean"
    return add_columns_by_row(docs, [text_bytes()], schema, grade_text)


def compute_thresholds(spacing: np.ndarray) -> np.ndarray:
    """Build ordered thresholds from ``spacing``: a first value, then gaps passed through softplus."""
    return np.cumsum(np.append(spacing[0], np.logaddexp(0, spacing[1:])))


def likelihood_gradients(
    scores: np.ndarray, spacing: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the mean negative log-likelihood w.r.t. ``scores`` and ``spacing``.

    A level's probability factors as ``P(above lower) * P(below upper) * (1 - exp(-gap))``, which
    avoids dividing by a small difference of probabilities.
    """
    bounds = np.concatenate([[-np.inf], compute_thresholds(spacing), [np.inf]])
    lower, upper = bounds[levels], bounds[levels + 1]
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    grad_lower = _sigmoid(lower - scores) + gap_term
    grad_upper = -_sigmoid(scores - upper) - gap_term
    grad_bounds = np.bincount(levels, grad_lower, len(bounds))
    grad_bounds += np.bincount(levels + 1, grad_upper, len(bounds))
    grad_spacing = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
        1, _sigmoid(spacing[1:])
    )
    return -(grad_lower + grad_upper) / len(levels), grad_spacing / len(levels)


class _DesignMatrix:
    """A sparse design matrix with mean-centred columns.

    Buckets whose mean value is below the L1 penalty are dropped, as their weights would stay zero.
    """

    def __init__(
        self, examples: Sequence[tuple[np.ndarray, np.ndarray]], penalty: float
    ):
        buckets, values = map(np.concatenate, zip(*examples))
        means = np.zeros(NUM_BUCKETS, np.float32)
        np.add.at(means, buckets, values / len(examples))
        is_active = means > penalty
        # Every text has this feature, so keeping it guarantees that no row is empty.
        is_active[_REPEAT_FEATURE % NUM_BUCKETS] = True
        self.buckets = np.flatnonzero(is_active)
        self.means = means[is_active]
        active_idx = np.flatnonzero(is_active[buckets])
        self._bounds = active_idx.searchsorted(
            offsets([len(example[0]) for example in examples])
        )
        self._columns = (np.cumsum(is_active) - 1)[buckets[active_idx]]
        self._values = values[active_idx]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        terms = weights.astype(np.float32).take(self._columns)
        terms *= self._values
        return np.add.reduceat(terms, self._bounds[:-1]) - self.means @ weights

    def gradient(self, grad_scores: np.ndarray) -> np.ndarray:
        terms = grad_scores.repeat(np.diff(self._bounds))
        terms *= self._values
        return (
            np.bincount(self._columns, terms, len(self.means))
            - self.means * grad_scores.sum()
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
