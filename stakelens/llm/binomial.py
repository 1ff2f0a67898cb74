"""Exact binomial tail probabilities, used to derive thresholds with statistical guarantees."""

from __future__ import annotations

import math
from bisect import bisect_right

import numpy as np

# Terms more than _TAIL_WIDTH * (stddev + 1) from the largest are negligible in double precision.
_TAIL_WIDTH = 40
_BISECTION_STEPS = 50


def binomial_cdf(count: int, trials: int, p: float) -> float:
    """Return the probability of at most ``count`` successes, given success probability ``p``."""
    if count < 0:
        return 0.0
    if count >= trials or p <= 0:
        return 1.0
    if p >= 1:
        return 0.0
    mean = trials * p
    margin = _TAIL_WIDTH * (math.sqrt(mean * (1 - p)) + 1)
    k_min = max(0, int(min(count, mean) - margin))
    k_max = min(count, int(mean + margin))
    log_comb = (
        math.lgamma(trials + 1)
        - math.lgamma(k_min + 1)
        - math.lgamma(trials - k_min + 1)
    )
    log_first_term = log_comb + k_min * math.log(p) + (trials - k_min) * math.log1p(-p)
    k = np.arange(k_min, k_max)
    log_ratios = np.log((trials - k) / (k + 1) * p / (1 - p))
    return min(
        1.0, float(np.exp(np.cumsum(np.append(log_first_term, log_ratios))).sum())
    )


def critical_count(trials: int, p: float, alpha: float) -> int:
    """Return the largest count whose CDF is at most ``alpha``, or -1 if there is none."""
    return (
        bisect_right(range(trials + 1), alpha, key=lambda k: binomial_cdf(k, trials, p))
        - 1
    )


def clopper_pearson_upper_bound(count: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound on the success rate at confidence ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(count, trials, mid) > alpha else (low, mid)
        )
    return high
