"""Column expressions for ``yyyyMMdd`` business dates.

Dates are in UTC unless another time zone is given; the session time zone has no effect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakelens.days import DAY_MS, end_ms, start_ms

# Dates outside this year range are treated as sentinel values, such as 99991231.
FIRST_YEAR = 1600
LAST_YEAR = 9000


def is_day_text(text: Column) -> Column:
    """Return true if the string is exactly eight ASCII digits."""
    return text.rlike(r"\A[0-9]{8}\z")


def parse_day(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` string as a date; null if malformed or outside the supported years.

    An out-of-range month or day rolls over, month first: ``20190229`` is 1 March 2019
    and ``20150000`` is 30 November 2014.
    """
    year, month, day = (
        F.substring(text, start, length).try_cast("int")
        for start, length in ((1, 4), (5, 2), (7, 2))
    )
    is_parseable = is_day_text(text) & year.between(FIRST_YEAR, LAST_YEAR)
    year_start = F.make_date(F.when(is_parseable, year), F.lit(1), F.lit(1))
    return F.date_add(F.add_months(year_start, month - 1), day - 1)


def format_day(date: Column) -> Column:
    """Format a date as a ``yyyyMMdd`` string."""
    return F.replace(date.cast("string"), F.lit("-"))


def shift_day(text: Column, days: int | Column) -> Column:
    """Shift a ``yyyyMMdd`` date by a number of calendar days, which may be negative."""
    return format_day(F.date_add(parse_day(text), days))


def floor_div(millis: Column, period_ms: int) -> Column:
    """Floor-divide epoch milliseconds by ``period_ms`` to get the period index since the epoch."""
    truncated_quotient = F.call_function("div", millis, F.lit(period_ms))
    return truncated_quotient - (millis % period_ms < 0).cast("long")


def date_of_millis(millis: Column, zone: str | None = None) -> Column:
    """Convert epoch milliseconds to a date in UTC or ``zone``; null outside the supported years."""
    in_range = millis.between(
        start_ms(f"{FIRST_YEAR}0101"), end_ms(f"{LAST_YEAR}1231") - 1
    )
    millis = F.when(in_range, millis)
    if zone is not None:
        millis = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(millis), zone))
    return F.date_from_unix_date(floor_div(millis, DAY_MS).cast("int"))
