"""Parsing and formatting of delimited records with an unknown number of fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    contains,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
    when,
)

from tradeloom.functions.text import ColumnOrName, or_else, replace_each

# Possessive quantifiers prevent a stack overflow in the regex engine on very long cells.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED_CELL = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'


def split_pipe_fields(line: ColumnOrName) -> Column:
    """Split a pipe-delimited line into fields. Quotes have no special meaning."""
    return split(line, r"\|")


def csv_cells(record: ColumnOrName, delimiter: str = ",") -> Column:
    """Split a CSV record into an array of cells.

    An opening quote is recognized only at the start of a cell. Within quotes, a doubled quote is
    an escaped quote. An unterminated quote extends to the end of the record.
    """
    sep = re.escape(delimiter)
    cell_pattern = rf'{sep}((?:"{_QUOTED_TEXT}"?)?[^{sep}]*)'
    raw_cells = regexp_extract_all(concat(lit(delimiter), record), lit(cell_pattern))
    return when(contains(record, lit('"')), transform(raw_cells, _unquote)).otherwise(
        split(record, sep)
    )


def _unquote(cell: Column) -> Column:
    content, suffix = (regexp_extract(cell, _QUOTED_CELL, group) for group in (1, 2))
    return when(
        cell.startswith('"'), concat(replace_each(content, [('""', '"')]), suffix)
    ).otherwise(cell)


def cell_at(cells: ColumnOrName, position: Column | int) -> Column:
    """Return the cell at a 1-based position, or null if the position is 0 or out of bounds."""
    return get(cells, position - 1)


def header_position(header: ColumnOrName, name: Column | str) -> Column:
    """Return the 1-based position of the first header cell equal to ``name``, or 0 if not found."""
    return array_position(header, name).cast("int")


def csv_record(*cells: ColumnOrName, delimiter: str = ",") -> Column:
    """Format strings as a CSV record with minimal quoting. Nulls become empty cells."""
    return concat_ws(delimiter, *(_quote(or_else(cell), delimiter) for cell in cells))


def _quote(cell: Column, delimiter: str) -> Column:
    quoted = concat(lit('"'), replace_each(cell, [('"', '""')]), lit('"'))
    return when(cell.rlike(f'[{re.escape(delimiter)}"\r\n]'), quoted).otherwise(cell)
