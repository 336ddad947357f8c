"""String cleaning, matching and classification. Nulls propagate unless documented otherwise."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    contains,
    create_map,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    try_element_at,
    upper,
    when,
)

ColumnOrName = Column | str

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value placeholders that spreadsheets and DataFrame libraries write to CSV.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, allowing it to contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    trimmed = btrim(text, lit(WHITE_SPACE))
    if not isinstance(text, str):
        return trimmed
    # Fast path: most values start and end with visible ASCII, and checking costs a sixth as much as trimming.
    last_byte = f"substring(binary({quote_identifier(text)}), -1)"
    is_trimmed = expr(
        f"{quote_identifier(text)} >= '!' AND {quote_identifier(text)} < '~' AND {last_byte} >= X'21' AND {last_byte} < X'7F'"
    )
    return when(is_trimmed, col(text)).otherwise(trimmed)


def upper_trim(text: ColumnOrName) -> Column:
    return upper(trim(text))


def squeeze(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace into a single space and trim."""
    collapsed = regexp_replace(text, r"(?U)\s+", " ")
    if isinstance(text, str):
        # Fast path: most values are printable ASCII with single spaces, and checking is cheaper than replacing.
        is_normalized = col(text).rlike(r"^[ -~]*+\z") & ~col(text).contains("  ")
        collapsed = when(is_normalized, col(text)).otherwise(collapsed)
    return F.trim(collapsed)


def join_lines(text: ColumnOrName) -> Column:
    """Replace each line break (CRLF or LF) with a space."""
    joined = replace_each(text, [("\r\n", " "), ("\n", " ")])
    return when(contains(text, lit("\n")), joined).otherwise(as_column(text))


def one_line(text: ColumnOrName) -> Column:
    """Collapse consecutive CR and LF characters into a single space and trim."""
    has_line_break = contains(text, lit("\n")) | contains(text, lit("\r"))
    return when(has_line_break, trim(regexp_replace(text, r"[\r\n]+", " "))).otherwise(
        trim(text)
    )


def remove_control_chars(text: ColumnOrName) -> Column:
    """Remove control characters below U+0020."""
    return regexp_replace(text, r"[\x00-\x1f]", "")


def alphanumeric_key(text: ColumnOrName) -> Column:
    """Build a punctuation-insensitive key by uppercasing and keeping only A-Z and 0-9."""
    return regexp_replace(upper(text), "[^A-Z0-9]", "")


def or_else(value: ColumnOrName, default: str | int | float | bool = "") -> Column:
    """Replace null with ``default``."""
    return coalesce(value, lit(default))


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def tokens_to_null(
    text: ColumnOrName, tokens: Sequence[str] = MISSING_VALUE_TOKENS
) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    text = as_column(text)
    return when(~text.isin(*tokens), text)


def first_non_empty(*columns: ColumnOrName) -> Column:
    """Return the first value that is neither null nor empty."""
    return coalesce(*map(empty_to_null, columns))


def concat_null_as_empty(*columns: ColumnOrName, separator: str = "") -> Column:
    """Concatenate columns, treating nulls as empty strings so that no separator is dropped."""
    return concat_ws(separator, *map(or_else, columns))


def replace_each(text: ColumnOrName, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal replacements in order, replacing all occurrences of each."""
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return as_column(text)


def substring_after(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the first ``separator``, or an empty string if not found."""
    return regexp_extract(text, rf"(?s)\Q{separator}\E(.*)", 1)


def contains_any(
    text: ColumnOrName, terms: Iterable[str], ignore_case: bool = False
) -> Column:
    """Check whether the text contains any of ``terms``. Null returns false, so a negated filter keeps nulls."""
    if ignore_case:
        text, terms = lower(text), [term.lower() for term in terms]
    conditions = [contains(text, lit(term)) for term in terms]
    return (
        or_else(reduce(operator.or_, conditions), False) if conditions else lit(False)
    )


def is_none_of(value: ColumnOrName, excluded: Iterable[str]) -> Column:
    """Check that the value is not in ``excluded``. Unlike ``NOT IN``, this returns true for null."""
    return or_else(~as_column(value).isin(*excluded), True)


def first_match(
    rules: Iterable[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none matches."""
    case_expr = None
    for condition, label in rules:
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return (
        lit(default).cast("string")
        if case_expr is None
        else case_expr.otherwise(default)
    )


def classify(
    text: ColumnOrName,
    keywords: Mapping[str, Sequence[str]],
    default: str | None = None,
) -> Column:
    """Return the first label with a keyword contained in the text, or ``default`` if none matches."""
    return first_match(
        ((contains_any(text, terms), label) for label, terms in keywords.items()),
        default,
    )


def map_codes(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map codes to their labels, leaving unmapped values unchanged."""
    lookup = create_map(*(lit(text) for pair in labels.items() for text in pair))
    return coalesce(try_element_at(lookup, code), code)
