"""Reporting periods: months, quarters and the ten-day periods 1-10, 11-20 and 21 to month end."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_sort,
    ceil,
    concat,
    date_add,
    date_format,
    date_sub,
    dayofmonth,
    last_day,
    least,
    lit,
    make_dt_interval,
    sequence,
    struct,
    timestamp_add,
    to_date,
    transform,
    trunc,
    when,
    zip_with,
)

from tradeloom.functions.dates import timestamp_ntz_literal
from tradeloom.functions.text import ColumnOrName, as_column

# The business time zone is Western Indonesian Time, which has no daylight saving.
LOCAL_UTC_OFFSET_HOURS = 7


def local_day(
    utc_time: ColumnOrName, offset_hours: int = LOCAL_UTC_OFFSET_HOURS
) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a local date."""
    return to_date(timestamp_add("HOUR", lit(offset_hours), utc_time))


def in_local_days(utc_time: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Check whether a UTC timestamp falls within an inclusive range of local dates.

    Converting the bounds rather than the column allows predicate pushdown to the Parquet scan.
    """
    offset = timedelta(hours=LOCAL_UTC_OFFSET_HOURS)
    start, end = (
        timestamp_ntz_literal(datetime.combine(day, time.min) - offset)
        for day in (start_date, end_date + timedelta(days=1))
    )
    return (as_column(utc_time) >= start) & (as_column(utc_time) < end)


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """Format a date as a month label, e.g. ``2026-09``."""
    return date_format(day, "yyyy-MM")


def quarter_label(day: ColumnOrName) -> Column:
    """Format a date as a quarter label, e.g. ``2026Q3``."""
    return date_format(day, "yyyy'Q'Q")


def ten_day_number(day: ColumnOrName) -> Column:
    """Return the ten-day period of the month (1, 2 or 3) that contains the date."""
    day_of_month = dayofmonth(day)
    return when(day_of_month > 20, 3).otherwise(ceil(day_of_month / 10).cast("int"))


def ten_day_start(day: ColumnOrName) -> Column:
    return date_add(month_start(day), ten_day_number(day) * 10 - 10)


def ten_day_end(day: ColumnOrName) -> Column:
    return when(dayofmonth(day) > 20, last_day(day)).otherwise(
        date_add(ten_day_start(day), 9)
    )


def month_tag(day: ColumnOrName) -> Column:
    """Format a date as the month tag used in file names, e.g. ``26 09 Sep``."""
    return date_format(day, "yy MM MMM")


def ten_day_tag(day: ColumnOrName) -> Column:
    """Format a date as the ten-day period tag used in file names, e.g. ``26 09 Sep (2)``."""
    return concat(
        month_tag(day), lit(" ("), ten_day_number(day).cast("string"), lit(")")
    )


def month_part(day: ColumnOrName, split_days: Sequence[int]) -> Column:
    """Return the date's 1-based period number when the month is split after each of ``split_days``."""
    return sum(((dayofmonth(day) > split).cast("int") for split in split_days), lit(1))


def find_date_gaps(dates: ColumnOrName, start_date: Column, end_date: Column) -> Column:
    """Find the maximal ranges of missing dates from ``start_date`` to ``end_date``.

    All ``dates`` must lie within those bounds. Returns an array of inclusive (``start``, ``end``) structs.
    """
    sorted_dates = array_sort(dates)
    candidate_gaps = zip_with(
        array_prepend(sorted_dates, date_sub(start_date, 1)),
        array_append(sorted_dates, date_add(end_date, 1)),
        lambda prev, curr: struct(
            date_add(prev, 1).alias("start"), date_sub(curr, 1).alias("end")
        ),
    )
    return F.filter(candidate_gaps, lambda gap: gap["start"] <= gap["end"])


def split_date_range(start_date: Column, end_date: Column, max_days: int) -> Column:
    """Split a date range into chunks of ``max_days``; the last chunk may be shorter.

    Returns an array of inclusive (``start``, ``end``) structs.
    """
    return transform(
        sequence(start_date, end_date, make_dt_interval(lit(max_days))),
        lambda start: struct(
            start.alias("start"),
            least(date_add(start, max_days - 1), end_date).alias("end"),
        ),
    )
