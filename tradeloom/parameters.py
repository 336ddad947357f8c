"""Date, month and quarter job parameters. Results never depend on the system clock."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from tradeloom.errors import InputError
from tradeloom.functions.dates import MONTH_NAMES

# Default reporting timestamp. The CLI always requires an explicit one.
DEFAULT_NOW = datetime(2026, 9, 25, 12)
DEFAULT_AS_OF = DEFAULT_NOW.date()

# Sources are complete only up to this many days before today.
DATA_LAG_DAYS = 2

_RELATIVE_STEPS = {"prev": -1, "previous": -1, "current": 0, "next": 1}


def shift_month(day: date, months: int = 0) -> date:
    """Return the first day of the month offset by ``months`` from the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def shift_quarter(day: date, quarters: int = 0) -> date:
    """Return the first day of the quarter offset by ``quarters`` from the quarter of ``day``."""
    return shift_month(day, 3 * quarters - (day.month - 1) % 3)


def month_abbreviation(day: date) -> str:
    """Return the English month abbreviation, e.g. ``Sep``, regardless of the system locale."""
    return MONTH_NAMES[day.month - 1][:3]


def quarter_name(day: date) -> str:
    return f"{day.year:04d}Q{(day.month + 2) // 3}"


def ten_day_periods(end_date: date, count: int) -> list[tuple[date, date]]:
    """Return the start and end dates of the last ``count`` ten-day periods, truncating the latest at ``end_date``."""
    if count < 1:
        raise InputError("at least one period is needed")
    periods = []
    for _ in range(count):
        start_date = end_date.replace(day=min((end_date.day - 1) // 10, 2) * 10 + 1)
        periods.insert(0, (start_date, end_date))
        end_date = start_date - timedelta(days=1)
    return periods


def open_months(end_date: date) -> list[tuple[date, date]]:
    """Return the start and end dates of the previous full month and the month to date, as of ``end_date``."""
    return [
        (shift_month(end_date, -1), shift_month(end_date) - timedelta(days=1)),
        (shift_month(end_date), end_date),
    ]


def parse_month(token: str, as_of: date) -> date:
    """Parse ``YYYY-MM``, ``current``, ``prev`` or ``next`` into the first day of that month."""
    if token in _RELATIVE_STEPS:
        return shift_month(as_of, _RELATIVE_STEPS[token])
    if not re.fullmatch(r"(?!0000)\d{4}-(0[1-9]|1[0-2])", token):
        raise InputError(
            f"{token!r} is not a month: use YYYY-MM, current, prev or next"
        )
    return date(int(token[:4]), int(token[5:]), 1)


def read_months(tokens: str | Sequence[str], as_of: date) -> list[date] | None:
    """Parse a sequence or comma-separated list into sorted, distinct months. Return None for ``all``."""
    if tokens == "all":
        return None
    month_tokens = tokens.split(",") if isinstance(tokens, str) else tokens
    return sorted(
        {parse_month(token.strip(), as_of) for token in month_tokens if token.strip()}
    )


def parse_quarter(token: str, as_of: date) -> date:
    """Parse ``YYYYQn``, ``current``, ``previous`` or ``next`` into the first day of that quarter."""
    if token in _RELATIVE_STEPS:
        return shift_quarter(as_of, _RELATIVE_STEPS[token])
    if not re.fullmatch(r"(?!0000)\d{4}[Qq][1-4]", token):
        raise InputError(
            f"{token!r} is not a quarter: use YYYYQn, current, previous or next"
        )
    return date(int(token[:4]), 3 * int(token[5]) - 2, 1)


def parse_quarter_bounds(token: str, as_of: date) -> tuple[date, date] | None:
    """Return the start and end dates of a quarter or a range such as ``2026Q1..current``, or None for ``all``."""
    if token == "all":
        return None
    start, _, end = token.partition("..")
    first_quarter = parse_quarter(start, as_of)
    last_quarter = parse_quarter(end or start, as_of)
    if first_quarter > last_quarter:
        raise InputError(f"the quarters {token!r} end before they start")
    return first_quarter, shift_quarter(last_quarter, 1) - timedelta(days=1)


def read_quarters(token: str, as_of: date) -> list[str] | None:
    """Parse a quarter or quarter range into a list of quarter names. Return None for ``all``."""
    bounds = parse_quarter_bounds(token, as_of)
    return None if bounds is None else quarters_between(*bounds)


def quarters_between(start_date: date, end_date: date) -> list[str]:
    """Return the names of the quarters from ``start_date`` to ``end_date``, inclusive."""
    count = (
        4 * (end_date.year - start_date.year)
        + (end_date.month - 1) // 3
        - (start_date.month - 1) // 3
        + 1
    )
    return [quarter_name(shift_quarter(start_date, offset)) for offset in range(count)]
