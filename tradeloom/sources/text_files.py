"""Read text and CSV files with all values as strings.

Every row includes its source metadata (``file_path`` and ``file_time``). Sort by ``split_start``,
then ``place``, to recover the row order within a file.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    get,
    isnull,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from tradeloom.execution import materialize
from tradeloom.formats import CSV
from tradeloom.functions.delimited import csv_cells
from tradeloom.functions.names import is_workbook
from tradeloom.functions.text import first_match
from tradeloom.operators.joins import semi_join
from tradeloom.sources.dialects import Dialect
from tradeloom.sources.headers import HeaderKeywords, map_cells_by_header
from tradeloom.sources.schemas import build_schema

log = logging.getLogger(__name__)


def read_lines(
    spark: SparkSession, paths: list[str], dialect: Dialect = Dialect()
) -> DataFrame:
    """Read each physical line as ``line_text``. Large files are split across tasks."""
    return _select_with_file_position(
        spark.read.text(paths, recursiveFileLookup=True),
        dialect.line(col("value")).alias("line_text"),
    )


def read_csv_by_position(
    spark: SparkSession,
    paths: list[str],
    columns: Sequence[str],
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read CSV data rows, mapping columns by position. Files whose header has too few columns are skipped."""
    readable_files_df, _ = _get_readable_files(
        read_csv_headers(spark, paths, len(columns), dialect)
    )
    records_df = semi_join(
        _scan_records(spark, paths, len(columns), dialect),
        readable_files_df,
        ["file_path"],
    )
    return records_df.withColumns(
        {name: get("cells", index) for index, name in enumerate(columns)}
    ).drop("cells")


def read_csv_by_header(
    spark: SparkSession,
    paths: list[str],
    columns: Sequence[str],
    header_keywords: HeaderKeywords | None = None,
    required_columns: Sequence[str] = (),
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read CSV data rows, mapping columns by each file's own header."""
    readable_files_df, max_columns = _get_readable_files(
        read_csv_headers(spark, paths, dialect=dialect)
    )
    return map_cells_by_header(
        _scan_records(spark, paths, max_columns, dialect),
        readable_files_df,
        columns,
        header_keywords,
        required_columns,
    )


def read_csv_headers(
    spark: SparkSession,
    paths: list[str],
    min_columns: int = 1,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Return each file's parsed ``header`` and the ``reason`` it is unreadable (null for readable files)."""
    first_line = min_by(
        "line_text", when(col("line_text") != "", struct("split_start", "place"))
    )
    is_valid_utf8 = bool_and(F.is_valid_utf8("line_text"))
    lines_df = read_lines(spark, paths, dialect)
    files_df = lines_df.groupBy("file_path").agg(
        first_line.alias("first_line"), is_valid_utf8.alias("is_text")
    )
    reason = first_match(
        [
            (~col("is_text"), "not UTF-8 text"),
            (isnull("header"), "no header"),
            (size("header") < min_columns, f"header has under {min_columns} cells"),
        ]
    )
    headers_df = files_df.withColumn(
        "header", csv_cells("first_line", dialect.delimiter)
    )
    return materialize(
        headers_df.select("file_path", "header", reason.alias("reason")), "headers"
    )


def log_skipped_files(files_df: DataFrame) -> None:
    """Log each ``file_path`` and its ``reason``, fetching one partition at a time to the driver."""
    for row in files_df.select("file_path", "reason").toLocalIterator():
        log.warning("a file cannot be read and is left out: %s, %s", *row)


def _get_readable_files(headers_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the readable files and their maximum column count, logging any skipped files."""
    is_readable = isnull("reason")
    max_columns, skipped_count = headers_df.agg(
        F.max(when(is_readable, size("header"))), count("reason")
    ).first()
    if skipped_count:
        log_skipped_files(headers_df.filter(~is_readable))
    return headers_df.filter(is_readable), max_columns or 1


def _scan_records(
    spark: SparkSession, paths: list[str], num_columns: int, dialect: Dialect
) -> DataFrame:
    schema = build_schema(*(f"cell_{index}" for index in range(num_columns)))
    scan_df = spark.read.csv(
        paths,
        schema,
        recursiveFileLookup=True,
        **CSV.read_options,
        **dialect.csv_options,
    )
    return _select_with_file_position(
        scan_df, array(*map(dialect.cell, schema.names)).alias("cells")
    )


def _select_with_file_position(scan_df: DataFrame, content: Column) -> DataFrame:
    """Select ``content`` with file metadata and row position.

    Must be applied directly to the file scan to capture row order. Workbooks in the same
    directories are filtered out without being opened.
    """
    return scan_df.filter(~is_workbook("_metadata.file_name")).select(
        content,
        "_metadata.file_path",
        col("_metadata.file_modification_time").alias("file_time"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
    )
