"""Ingest raw files into input tables, reading values as strings and tracking each row's source and position.

Directory layout and file format for each input::

    order_reports/<file_name>                                  CSV, 16 columns mapped by position
    shop_orders/<shop>/<file_name>                             CSV or workbooks, mapped by header
    video_orders/<shop>/<file_name>                            CSV or workbooks, mapped by header
    distributor_rows/<edition>/<source_file>/<sheet_name>.csv  CSV or workbooks, mapped by header
    ledger_rows/<sheet>.csv, master_sheets/<sheet>.csv         CSV or workbooks, mapped by header
    erp_lines/, erp_orders/, product_master/, customer_master/ CSV or workbooks, mapped by header
    run_counts/                                                CSV or workbooks, mapped by header
    export_lines/<feed>/<account>/<file_name>                  text, one row per line
    stored_files/<dataset>/<folder>/<file_name>                any format, one row per file
    report_mails/                                              saved emails, one row per file

A workbook is treated as a directory of sheets. If the layout has no sheet level, only the first
sheet is read. A workbook is skipped if its directory contains a CSV file with the same base name.
A ``_dialect.json`` in an input's directory sets the delimiter and encoding of its text files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    regexp_replace,
    shiftleft,
    split,
    when,
)
from pyspark.sql.types import StructType, TimestampType

from tradeloom.execution import materialize
from tradeloom.functions.dates import to_utc_timestamp_ntz
from tradeloom.functions.links import percent_decode
from tradeloom.functions.names import is_workbook, with_extension
from tradeloom.operators.joins import anti_join, match
from tradeloom.operators.ordering import with_row_number
from tradeloom.operators.shaping import (
    conform_to_schema,
    create_empty_df,
    union_by_name,
)
from tradeloom.paths import ClusterPath
from tradeloom.sources.dialects import Dialect
from tradeloom.sources.mails import decode_mails
from tradeloom.sources.payloads import read_files
from tradeloom.sources.schemas import INPUT_SCHEMAS, ORDER_REPORT_COLUMNS, build_schema
from tradeloom.sources.text_files import (
    read_csv_headers,
    log_skipped_files,
    read_csv_by_header,
    read_csv_by_position,
    read_lines,
)
from tradeloom.sources.workbooks import (
    read_sheets_by_header,
    read_workbook_rows,
    find_unconverted_workbooks,
)

PATH_LEVELS = {
    "order_reports": ("file_name",),
    "shop_orders": ("shop", "file_name"),
    "video_orders": ("shop", "file_name"),
    "distributor_rows": ("edition", "source_file", "sheet_name"),
    "ledger_rows": ("sheet",),
    "master_sheets": ("sheet",),
    "erp_lines": (),
    "erp_orders": (),
    "product_master": (),
    "customer_master": (),
    "export_lines": ("feed", "account", "file_name"),
    "stored_files": ("dataset", "folder", "file_name"),
    "run_counts": (),
    "report_mails": (),
}

# Product master headers are named inconsistently ("ItemName", "Variant", "Type of Item"), so match by keyword.
PRODUCT_HEADER_KEYWORDS = {
    "item_name": ("item", "name"),
    "brand": ("brand",),
    "category": ("category",),
    "sub_category": ("sub", "category"),
    "variant_name": ("variant",),
    "product_name": ("product", "name"),
    "item_type": ("type",),
}
# All columns are required by default. These inputs override that because their columns vary between files by design.
_REQUIRED_COLUMN_OVERRIDES = {
    "shop_orders": (),
    "ledger_rows": (),
    "master_sheets": (),
    "product_master": ("item_name",),
}
_SHEET_LEVELS = ("sheet", "sheet_name")
FILE_TIME_COLUMNS = ("landed_at", "exported_ts", "fetched_at", "modified_at")
_ROWS_PER_SPLIT_BITS = 32


def read_raw_files(
    input_dir: ClusterPath, include_paths: Sequence[str] = (), lenient: bool = False
) -> DataFrame:
    """Read the raw files in ``input_dir``, or only ``include_paths`` if given.

    The directory name identifies the input. The result has that input's schema, followed by
    ``file_path`` and ``file_time``. Raises ``MissingColumnsError`` if a header lacks a required
    column, unless ``lenient`` is set.
    """
    spark = input_dir.spark
    input_name = input_dir.name
    paths = list(include_paths) or [str(input_dir)]
    dialect = Dialect.of(input_dir)
    schema = INPUT_SCHEMAS[input_name]
    metadata_columns = _build_file_metadata_columns(PATH_LEVELS[input_name])
    id_column, *columns = schema.names
    if input_name == "stored_files":
        raw_df = _read_files_with_row_ids(spark, paths)
    elif input_name == "report_mails":
        raw_df = decode_mails(_read_files_with_row_ids(spark, paths))
    elif input_name == "export_lines":
        log_skipped_files(_find_misplaced_workbooks(spark, paths))
        raw_df = _with_row_ids(read_lines(spark, paths, dialect))
    elif input_name == "order_reports":
        log_skipped_files(_find_misplaced_workbooks(spark, paths))
        raw_df = _with_row_ids(
            read_csv_by_position(spark, paths, ORDER_REPORT_COLUMNS, dialect)
        )
    else:
        data_columns = [column for column in columns if column not in metadata_columns]
        required_columns = (
            () if lenient else _REQUIRED_COLUMN_OVERRIDES.get(input_name, data_columns)
        )
        raw_df = _with_row_ids(
            _read_tables_by_header(
                spark, input_name, paths, data_columns, required_columns, dialect
            )
        )
    output_schema = StructType(
        [*schema, *build_schema("file_path", "file_time", file_time=TimestampType())]
    )
    return conform_to_schema(
        raw_df.withColumnRenamed("row_id", id_column).withColumns(metadata_columns),
        output_schema,
    )


def find_pending_paths(input_dir: ClusterPath, ingested_df: DataFrame) -> list[str]:
    """Return paths of files that are new or modified since ingestion, glob-escaped for Spark's readers."""
    ingested_path = when(
        is_workbook("file_path"), with_extension("file_path", ".csv")
    ).otherwise(col("file_path"))
    files_df = read_files(input_dir.spark, [str(input_dir)])
    ingested_files_df = ingested_df.select("file_path", "file_time").distinct()
    pending_df = anti_join(
        files_df,
        ingested_files_df,
        {"file_path": ingested_path, "file_time": "file_time"},
    )
    escaped_path = regexp_replace(percent_decode("file_path"), r"[\\*?{}\[\]]", r"\\$0")
    return [path for (path,) in pending_df.select(escaped_path).collect()]


def unreadable(input_dir: ClusterPath) -> DataFrame:
    """Return the ``file_path``, path levels and ``reason`` for each file that ``read_raw_files`` cannot read."""
    spark = input_dir.spark
    input_name = input_dir.name
    paths = [str(input_dir)]
    dialect = Dialect.of(input_dir)
    if input_name in ("stored_files", "report_mails"):
        files_df = create_empty_df(spark, build_schema("file_path", "reason"))
    elif input_name == "export_lines":
        files_df = _find_misplaced_workbooks(spark, paths)
    elif input_name == "order_reports":
        files_df = union_by_name(
            read_csv_headers(spark, paths, len(ORDER_REPORT_COLUMNS), dialect),
            _find_misplaced_workbooks(spark, paths),
        )
    else:
        workbook_rows_df = read_workbook_rows(
            find_unconverted_workbooks(read_files(spark, paths))
        )
        files_df = union_by_name(
            read_csv_headers(spark, paths, dialect=dialect),
            workbook_rows_df.selectExpr("file_path", "error AS reason"),
        )
    metadata_columns = _build_file_metadata_columns(PATH_LEVELS[input_name])
    path_columns = (
        metadata_columns[level].alias(level) for level in PATH_LEVELS[input_name]
    )
    return materialize(
        files_df.filter("reason IS NOT NULL").select(
            "file_path", *path_columns, "reason"
        ),
        "unreadable",
    )


def _find_misplaced_workbooks(spark: SparkSession, paths: list[str]) -> DataFrame:
    workbooks_df = find_unconverted_workbooks(read_files(spark, paths))
    return workbooks_df.select(
        "file_path", lit("a workbook, where text is expected").alias("reason")
    )


def _read_tables_by_header(
    spark: SparkSession,
    input_name: str,
    paths: list[str],
    columns: Sequence[str],
    required_columns: Sequence[str],
    dialect: Dialect,
) -> DataFrame:
    header_keywords = (
        PRODUCT_HEADER_KEYWORDS if input_name == "product_master" else None
    )
    csv_df = read_csv_by_header(
        spark, paths, columns, header_keywords, required_columns, dialect
    )
    workbooks_df = find_unconverted_workbooks(read_files(spark, paths))
    if workbooks_df.isEmpty():
        return csv_df
    all_sheets = any(level in _SHEET_LEVELS for level in PATH_LEVELS[input_name])
    return union_by_name(
        csv_df,
        read_sheets_by_header(
            workbooks_df, columns, header_keywords, all_sheets, required_columns
        ),
    )


def _read_files_with_row_ids(spark: SparkSession, paths: list[str]) -> DataFrame:
    files_df = read_files(spark, paths)
    return match(
        files_df,
        with_row_number(files_df.select("file_path"), [], ["file_path"], "row_id"),
        ["file_path"],
    )


def _build_file_metadata_columns(levels: Sequence[str]) -> dict[str, Column]:
    """Build the column expressions derived from a file's path and modification time."""
    path_columns = {
        level: percent_decode(element_at(split("file_path", "/"), index - len(levels)))
        for index, level in enumerate(levels)
    }
    sheet_columns = {
        level: with_extension(path_columns[level], "")
        for level in _SHEET_LEVELS
        if level in path_columns
    }
    return {
        **path_columns,
        **sheet_columns,
        **dict.fromkeys(FILE_TIME_COLUMNS, to_utc_timestamp_ntz("file_time")),
    }


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` ordered by file path, then position in the file. Only splits are sorted, not rows."""
    split_keys = ["file_path", "split_start"]
    df = materialize(df, "raw-rows")
    splits_df = with_row_number(
        df.groupBy(*split_keys).agg(F.min("place").alias("first_place")),
        [],
        split_keys,
        "split_no",
    )
    row_id = (
        shiftleft("split_no", _ROWS_PER_SPLIT_BITS) + col("place") - col("first_place")
    )
    numbered_df = match(df, splits_df, split_keys).withColumn("row_id", row_id)
    return numbered_df.drop("split_start", "place", "first_place", "split_no")
