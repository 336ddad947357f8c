"""Parsing for ERP API JSON records, which use ``false`` for null and ``[id, label]`` for a related record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    flatten,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    to_json,
    try_variant_get,
    when,
)

from tradeloom.functions.text import ColumnOrName

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_objects(line: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse a line into an array of one struct of variant ``fields``; empty unless it is exactly one JSON object.

    Spark stops parsing after the first JSON value. To detect trailing content, the line is wrapped
    in an array ending in a null sentinel, which is reached only if nothing follows the object.
    """
    schema = f"array<struct<{', '.join(f'{field} variant' for field in fields)}>>"
    parsed = from_json(concat(lit("["), line, lit(",null]")), schema, _STRICT_JSON)
    valid = F.filter(
        array(parsed), lambda values: (size(values) == 2) & get(values, 1).isNull()
    )
    return array_compact(flatten(valid))


def member_text(field: Column) -> Column:
    """Convert a JSON field to a string, using the label of an ``[id, label]`` pair and null for ``false``."""
    value = when(
        schema_of_variant(field).startswith("ARRAY"),
        try_variant_get(field, "$[1]", "variant"),
    )
    value = value.otherwise(field)
    return when(to_json(value) != "false", value.try_cast("string"))


def member_number(field: Column) -> Column:
    """Convert a JSON field to a double, or null if it is not a JSON number."""
    return when(
        schema_of_variant(field).rlike("^(?:BIGINT|DECIMAL|DOUBLE)"),
        field.try_cast("double"),
    )
