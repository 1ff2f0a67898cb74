"""Helpers for business date parameters: ``yyyyMMdd`` strings, in UTC unless a time zone is given.

For date columns, see :mod:`stakelens.functions.dates`.
"""

from __future__ import annotations

import re
from datetime import UTC, date, datetime, time, timedelta, tzinfo
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

DAY_MS = 86_400_000


def _to_date(day: str) -> date:
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{8}", day):
        raise ValueError(f"{day!r} is not a day in the form yyyyMMdd")
    try:
        return date(int(day[:4]), int(day[4:6]), int(day[6:]))
    except ValueError:
        raise ValueError(f"{day!r} is not a calendar day") from None


def _to_zone(zone: str) -> tzinfo:
    try:
        return UTC if zone == "UTC" else ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError, OSError):
        raise ValueError(
            f"{zone!r} is not the name of a time zone, like Europe/Paris"
        ) from None


def check_zone(zone: str) -> str:
    """Return ``zone`` unchanged, or raise ``ValueError`` if it is not a valid time zone name."""
    _to_zone(zone)
    return zone


def check_day(day: str) -> str:
    """Return ``day`` unchanged, or raise ``ValueError`` if it is not a valid ``yyyyMMdd`` date."""
    _to_date(day)
    return day


def add_days(day: str, days: int) -> str:
    """Return ``day`` shifted by ``days``, which may be negative."""
    return (_to_date(day) + timedelta(days)).isoformat().replace("-", "")


def previous_day(day: str) -> str:
    """Return the previous calendar day."""
    return add_days(day, -1)


def next_day(day: str) -> str:
    """Return the next calendar day."""
    return add_days(day, 1)


def day_range(first_day: str, last_day: str) -> list[str]:
    """Return every calendar day from ``first_day`` to ``last_day``, inclusive."""
    num_days = (_to_date(last_day) - _to_date(first_day)).days + 1
    if num_days < 1:
        raise ValueError(
            f"the last day {last_day} lies before the first day {first_day}"
        )
    return [add_days(first_day, offset) for offset in range(num_days)]


def start_ms(day: str, zone: str = "UTC") -> int:
    """Return the start of the day in epoch milliseconds."""
    return (
        int(datetime.combine(_to_date(day), time(), _to_zone(zone)).timestamp()) * 1000
    )


def end_ms(day: str) -> int:
    """Return the exclusive end of the UTC day in epoch milliseconds."""
    return start_ms(day) + DAY_MS


def period_ms(first_day: str, last_day: str, zone: str = "UTC") -> range:
    """Return the epoch millisecond range covering these full days, accounting for DST changes."""
    days = day_range(first_day, last_day)
    return range(start_ms(days[0], zone), start_ms(next_day(days[-1]), zone))
