"""Number parsing and formatting. Parsing rules intentionally differ between sources.

A numeric string has an optional minus sign, 1 to 15 digits, and an optional decimal point followed by digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    concat,
    format_string,
    get,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rint,
    rlike,
    rpad,
    substring_index,
    transform,
    translate,
    when,
)

from tradeloom.functions.text import ColumnOrName, as_column, replace_each

_NUMERIC_PATTERN = r"^-?\d{1,15}(?:\.\d+)?\z"

# Decimal sums are exact, so results do not depend on aggregation order.
AMOUNT_DECIMAL_TYPE = "decimal(28,12)"


def is_numeric(text: ColumnOrName) -> Column:
    return rlike(text, lit(_NUMERIC_PATTERN))


def numeral(text: ColumnOrName, data_type: str = "double") -> Column:
    """Cast a numeric string to ``data_type``, or return null if invalid."""
    return when(is_numeric(text), as_column(text).cast(data_type))


def half_even(text: ColumnOrName) -> Column:
    """Parse a numeric string to an integer using half-even rounding, or return null if invalid."""
    text = as_column(text)
    rounded = bround(text.cast("decimal(38,22)")).cast("bigint")
    return when(
        is_numeric(text),
        when(text.contains("."), rounded).otherwise(text.cast("bigint")),
    )


def truncated(text: ColumnOrName) -> Column:
    """Parse a numeric string to an integer, truncating toward zero, or return 0 if invalid."""
    return when(
        is_numeric(text), substring_index(text, ".", 1).cast("bigint")
    ).otherwise(0)


def dotted_thousands(text: ColumnOrName) -> Column:
    """Parse an integer, treating every dot as a thousands separator (12.5 becomes 125), or return 0 if invalid."""
    digits = replace_each(text, [(".", "")])
    return when(is_numeric(digits), digits.cast("bigint")).otherwise(0)


def loose_amount(text: ColumnOrName) -> Column:
    """Parse an amount with a decimal comma or point, ignoring non-numeric characters, or return 0 if invalid."""
    stripped = regexp_replace(translate(text, ",", "."), r"[^0-9.\-]", "")
    return coalesce(numeral(text), numeral(stripped), lit(0.0))


def plain_decimal(number: ColumnOrName) -> Column:
    """Format a double as the shortest decimal string that round-trips, with no exponent or trailing ``.0``."""
    number = as_column(number)
    number_str = number.cast("string")
    return (
        when(
            (F.abs(number) < 1e15) & (number == rint(number)),
            number.cast("bigint").cast("string"),
        )
        .when(number_str.rlike(r"^(?:[-\d.]{1,16}|NaN|-?Infinity)\z"), number_str)
        .when(
            number.isNotNull(),
            get(transform(_shortest_scientific(number), _to_plain_decimal), 0),
        )
    )


def _shortest_scientific(number: Column) -> Column:
    """Return the 15-, 16- and 17-digit scientific forms that round-trip; the JVM default may be longer."""
    candidates = array(
        *(format_string(f"%.{decimals}e", number) for decimals in (14, 15, 16))
    )
    return F.filter(candidates, lambda text: text.cast("double") == number)


def _to_plain_decimal(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"[-.]|0*e.*", "")
    num_integer_digits = substring_index(scientific, "e", -1).cast("int") + 1
    unsigned = (
        when(
            num_integer_digits <= 0,
            concat(lit("0."), repeat(lit("0"), -num_integer_digits), digits),
        )
        .when(
            num_integer_digits >= length(digits), rpad(digits, num_integer_digits, "0")
        )
        .otherwise(overlay(digits, lit("."), num_integer_digits + 1, 0))
    )
    return concat(regexp_extract(scientific, "^-?", 0), unsigned)
