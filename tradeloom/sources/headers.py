"""Resolve CSV columns using each file's own header.

Reading many CSV files at once aligns them by position, which can silently swap columns. This module
resolves column positions once per file and joins them to that file's records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    expr,
    forall,
    lit,
    lower,
    regexp_replace,
    struct,
    transform,
    when,
)

from tradeloom.errors import MissingColumnsError
from tradeloom.functions.delimited import header_position
from tradeloom.functions.text import trim
from tradeloom.operators.joins import match

# Maps a column name to the keywords that identify its header when there is no exact match.
HeaderKeywords = Mapping[str, Sequence[str]]


def map_cells_by_header(
    records_df: DataFrame,
    headers_df: DataFrame,
    columns: Sequence[str],
    keywords: HeaderKeywords | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Map each record's ``cells`` to ``columns`` using the ``header`` for its ``file_path``.

    ``Order Number`` and `` order-number `` both normalize to ``order_number``; the leftmost match is used.
    Raises ``MissingColumnsError`` if a file lacks a ``required`` column; other missing columns are null.
    Records from files that are not in ``headers_df`` are dropped.
    """
    positions = {
        name: _find_column_position(name, (keywords or {}).get(name))
        for name in columns
    }
    normalized_df = headers_df.withColumn(
        "names", transform("header", _normalize_column_name)
    )
    if required:
        missing_cols = concat_ws(
            ", ", *(when(positions[name] == 0, name) for name in required)
        ).alias("lacking")
        invalid_df = normalized_df.select(
            struct("file_path", missing_cols).alias("file")
        ).filter("file.lacking != ''")
        count, example = invalid_df.agg(F.count("*"), F.min("file")).first()
        if count:
            raise MissingColumnsError(
                f"{example.file_path} lacks the column(s) {example.lacking}; {count} file(s) lack some"
            )
    joined_df = match(
        records_df,
        normalized_df.select(
            "file_path", array(*positions.values()).alias("positions")
        ),
        ["file_path"],
    )
    cells = {
        name: expr(f"get(cells, positions[{index}] - 1)")
        for index, name in enumerate(columns)
    }
    return joined_df.withColumns(cells).drop("cells", "positions")


def _normalize_column_name(cell: Column) -> Column:
    """Normalize a header cell to snake_case. Return "" if it contains a delimiter, as it was split on the wrong one."""
    return when(trim(cell).rlike("[,;|\t]"), "").otherwise(
        regexp_replace(lower(trim(cell)), "[^a-z0-9]+", "_")
    )


def _find_column_position(column: str, keywords: Sequence[str] | None) -> Column:
    exact_position = header_position("names", column)
    if not keywords:
        return exact_position
    has_all_keywords = transform(
        "names",
        lambda name: forall(lit(list(keywords)), lambda word: name.contains(word)),
    )
    return when(exact_position > 0, exact_position).otherwise(
        header_position(has_all_keywords, lit(True))
    )
