"""Column expressions for parsing ratio strings and comparing ratios with thresholds."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums depend on summation order, so all comparisons use values rounded to this
# many decimal places: 0.1 + 0.15 compares equal to 0.25 however it was summed.
DECIMALS = 12
_HALF_UNIT = Decimal("0.5").scaleb(-DECIMALS)


def is_finite(value: Column) -> Column:
    """Return true unless the value is NaN or infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(is_finite(value), value).otherwise(0.0)


def is_valid_ratio(text: Column) -> Column:
    """Check that a ratio string is null (undisclosed) or a finite decimal. Never returns null.

    Accepts ASCII digits with optional padding, sign, exponent and ``d`` or ``f`` suffix.
    This matches Spark's cast, excluding NaN, infinities and hexadecimal notation.
    """
    is_finite_number = is_finite(text.try_cast("double")).eqNullSafe(True)
    is_hex = text.contains("x") | text.contains("X")
    return text.isNull() | (is_finite_number & ~is_hex)


def parse_valid_ratio(text: Column) -> Column:
    """Parse a ratio string already validated by :func:`is_valid_ratio`; 0 if undisclosed."""
    return F.coalesce(text.try_cast("double"), F.lit(0.0))


def read_ratio(text: Column) -> Column:
    """Validate and parse a ratio string, returning 0 if undisclosed and null if invalid."""
    return F.when(is_valid_ratio(text), parse_valid_ratio(text))


def multiply_ratios(left: Column, right: Column) -> Column:
    """Multiply two ratios, normalizing -0.0 (zero times a negative number) to 0.0."""
    return left * right + 0.0


def clamp(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_ratio(ratio: Column) -> Column:
    """Round the ratio to the precision used for comparisons."""
    return F.round(ratio, DECIMALS)


def rank_key(ratio: Column) -> Column:
    """Return a whole-number key that sorts like the rounded ratio, avoiding decimal arithmetic."""
    return F.rint(ratio * 10.0**DECIMALS)


def meets_threshold(ratio: Column, threshold: float) -> Column:
    """Test ``round_ratio(ratio) >= threshold``, shifting the bound to avoid per-row rounding."""
    return _rounds_up_past(ratio, Decimal(str(threshold)) - _HALF_UNIT)


def exceeds_threshold(ratio: Column, threshold: float) -> Column:
    """Test ``round_ratio(ratio) > threshold``, shifting the bound to avoid per-row rounding."""
    return _rounds_up_past(ratio, Decimal(str(threshold)) + _HALF_UNIT)


def _rounds_up_past(ratio: Column, midpoint: Decimal) -> Column:
    # The midpoint itself is rounded away from zero.
    return ratio >= float(midpoint) if midpoint > 0 else ratio > float(midpoint)
