"""Date and timestamp parsing that is independent of the session time zone.

A string must match the pattern exactly and be a valid date. Month names are English and
case-insensitive, and sections in square brackets are optional. The input is evaluated several
times, so pass a column rather than an expensive expression where performance matters.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_add,
    expr,
    find_in_set,
    greatest,
    lit,
    lower,
    regexp_substr,
    rlike,
    substring,
    timestamp_add,
    unix_micros,
    when,
)

from tradeloom.functions.text import ColumnOrName, as_column

ISO_DATE = "yyyy-MM-dd"
ISO_TIME = "yyyy-MM-dd HH:mm:ss"
ISO_MINUTE = "yyyy-MM-dd HH:mm"
ISO_DATE_OR_TIME = "yyyy-MM-dd[ HH:mm:ss]"
DAY_FIRST = "dd/MM/yyyy"
DAY_FIRST_DATE_OR_TIME = "dd/MM/yyyy[ HH:mm:ss]"
DAY_MONTH_NAME_DATE = "dd MMM yyyy"
COMPACT_DATE = "yyyyMMdd"

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

ENGLISH_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
INDONESIAN_MONTHS = "jan,feb,mar,apr,mei,jun,jul,agu,sep,okt,nop,des"

# Day zero for spreadsheet serial dates.
SPREADSHEET_EPOCH = "1899-12-30"

_FIELD_REGEXES = {
    "yyyy": r"(?!0000)\d{4}",
    "yy": r"\d\d",
    "MMMM": f"(?i:{'|'.join(MONTH_NAMES)})",
    "MMM": "[A-Za-z]{3}",
    "MM": r"[01]\d",
    "dd": r"[0-3]\d",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    "[": "(?:",
    "]": ")?",
}
_FIELD = re.compile("|".join(map(re.escape, _FIELD_REGEXES)))


def parse_date(
    text: ColumnOrName, *patterns: str, months: Sequence[str] = (ENGLISH_MONTHS,)
) -> Column:
    """Parse a date using the first matching pattern, or return null if none matches.

    ``months`` holds the comma-separated ``MMM`` abbreviations for each accepted language.
    """
    candidates = [
        when(
            _matches_pattern(text, fmt),
            _to_iso_date(text, fmt, months).try_cast("date"),
        )
        for fmt in patterns
    ]
    return coalesce(*candidates) if len(candidates) > 1 else candidates[0]


def parse_time(text: ColumnOrName, pattern: str) -> Column:
    """Parse a ``timestamp_ntz``, or return null if the string does not match the pattern."""
    iso = _to_iso_date(text, pattern, [ENGLISH_MONTHS])
    if "HHmm" in pattern:
        iso = concat(
            iso,
            lit(" "),
            _extract_field(text, pattern, "HH"),
            lit(":"),
            _extract_field(text, pattern, "mm"),
        )
    elif not pattern.startswith(ISO_DATE):
        iso = concat(iso, _extract_field(text, pattern, " HH:mm:ss"))
    return when(_matches_pattern(text, pattern), iso.try_cast("timestamp_ntz"))


def _matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    regex = _FIELD.sub(lambda match: _FIELD_REGEXES[match.group()], pattern)
    return rlike(text, lit(rf"^{regex}\z"))


def _to_iso_date(text: ColumnOrName, pattern: str, months: Sequence[str]) -> Column:
    """Rearrange a matching string into ISO order for a cast, which is twice as fast as parsing by pattern."""
    if pattern.startswith(ISO_DATE):
        return as_column(text)
    year = (
        _extract_field(text, pattern, "yyyy")
        if "yyyy" in pattern
        else concat(lit("20"), _extract_field(text, pattern, "yy"))
    )
    month = _extract_field(text, pattern, "MM")
    if "MMM" in pattern:
        name = lower(_extract_field(text, pattern, "MMM"))
        month = greatest(
            lit(0), *(find_in_set(name, lit(names)) for names in months)
        ).cast("string")
    return concat_ws(
        "-",
        year,
        month,
        _extract_field(text, pattern, "dd") if "dd" in pattern else lit("01"),
    )


def _extract_field(text: ColumnOrName, pattern: str, field: str) -> Column:
    """Extract a field by position, indexing from the end if it follows a variable-length month name."""
    layout = pattern.replace("[", "").replace("]", "")
    start = layout.index(field)
    return substring(
        text, start - len(layout) if "MMMM" in layout[:start] else start + 1, len(field)
    )


def parse_day_number(text: ColumnOrName) -> Column:
    """Parse a five-digit spreadsheet serial date."""
    days = regexp_substr(text, lit(r"^\d{5}\z")).cast("int")
    return date_add(lit(SPREADSHEET_EPOCH).cast("date"), days)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'")


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp, such as a file modification time, to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours between two ``timestamp_ntz`` values, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast(
        "double"
    ) / 3600
