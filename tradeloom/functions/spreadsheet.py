"""Formatting of typed spreadsheet cells as they would appear in a CSV export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_add, when

from tradeloom.functions.dates import SPREADSHEET_EPOCH
from tradeloom.functions.numbers import plain_decimal
from tradeloom.functions.text import empty_to_null, map_codes, replace_each

# Serial number of 9999-12-31, the maximum spreadsheet date.
_LAST_DAY_NUMBER = 2_958_465
_SECONDS_PER_DAY = 86_400


def cell_text(cell_type: Column, value: Column) -> Column:
    """Format a ``text``, ``number``, ``day_number``, ``iso_time`` or ``boolean`` cell as a string.

    Integers have no trailing ``.0``, so postcodes and order numbers still match the master data.
    Dates use ISO format, omitting the time at midnight. Empty cells and other types return null.
    """
    number = value.try_cast("double")
    seconds = F.round(number * _SECONDS_PER_DAY).cast("bigint")
    timestamp = timestamp_add(
        "SECOND", seconds, lit(SPREADSHEET_EPOCH).cast("timestamp_ntz")
    )
    return (
        when(cell_type == "text", empty_to_null(value))
        .when(
            (cell_type == "day_number") & number.between(0, _LAST_DAY_NUMBER),
            _time_text(timestamp),
        )
        .when(cell_type.isin("number", "day_number"), plain_decimal(number))
        .when(cell_type == "iso_time", _time_text(value.try_cast("timestamp_ntz")))
        .when(cell_type == "boolean", map_codes(value, {"0": "FALSE", "1": "TRUE"}))
    )


def _time_text(timestamp: Column) -> Column:
    return replace_each(timestamp.cast("string"), [(" 00:00:00", "")])
