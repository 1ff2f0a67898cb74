"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Each PII type is matched independently, left to right and without overlaps. A match that fails
validation is discarded without trying a shorter match in its place.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled range of code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def passes_luhn(number: str) -> bool:
    """Return True if the card number passes the Luhn checksum."""
    digits = _extract_digits(number)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match.split(".")]
    return len(octets) == 4 and all(
        re.fullmatch("[0-9]{3}", octet) and octet <= "255" for octet in octets
    )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


# The email and IP patterns also match a bare local part or digit run, which validation rejects.
# This consumes a long run of such characters at once instead of retrying from every position.
_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
        lambda match: "@" in match,
    ),
    "ip": (re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), _is_ip),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda match: 16 <= len(_extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}
PII_TYPES = tuple(_PATTERNS)
# Format-independent constraints for each PII type.
_PLAUSIBILITY_CHECKS = {
    "email": lambda value: len(value) <= 254
    and re.search(r"(?i)@|[\[(]at[\])]", value),
    "ip": lambda value: _is_ip(value)
    or re.fullmatch(r"(?i)([0-9a-f]{0,4}:){3,7}[0-9a-f]*", value),
    "card": lambda value: 13 <= len(_extract_digits(value)) <= 19
    and passes_luhn(value),
    "phone": lambda value: 7 <= len(_extract_digits(value)) <= 15 and len(value) <= 32,
}


def is_plausible_value(kind: str, value: str) -> bool:
    """Return True if the value could be this PII type in any format. Unknown types always pass."""
    return kind not in _PLAUSIBILITY_CHECKS or bool(_PLAUSIBILITY_CHECKS[kind](value))


def find_pattern_spans(text: str) -> list[Span]:
    """Return the validated regex matches, in :data:`PII_TYPES` order and then by start offset."""
    has_digits = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if ("@" in text if kind == "email" else has_digits)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
