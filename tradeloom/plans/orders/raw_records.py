"""Parse multiline CSV records from order reports that were landed as physical lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get, lit, size

from tradeloom.catalog import job
from tradeloom.execution import materialize
from tradeloom.functions.delimited import csv_cells
from tradeloom.operators.shaping import union_by_name
from tradeloom.plans.orders.ingest import (
    filter_accepted_rows,
    find_rejected_files,
    parse_orders,
)
from tradeloom.sinks.listings import write_csv_report
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_input, find_unreadable_files
from tradeloom.sources.lines import (
    FILE_KEY,
    get_lines_after_header,
    filter_feed_lines,
    drop_empty_lines,
    get_first_lines,
    merge_multiline_records,
)
from tradeloom.sources.schemas import ORDER_REPORT_COLUMNS

REPORT_COLUMN_COUNT = len(ORDER_REPORT_COLUMNS)


@job
def multiline_csv_records(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Parse order reports with multiline quoted fields into complete records.

    A file with too few header columns is treated as a different export: it produces no records and
    is listed in ``narrow_order_files``.
    """
    records, rejected_files = parse_order_records(
        read_input(spark, inputs, "export_lines")
    )
    write_csv_report(OutputFolder(spark, output), "narrow_order_files", rejected_files)
    return records.select(
        "line_id",
        "account",
        "file_name",
        "line_count",
        "cell_count",
        "marketplace",
        "order_number",
        "item_name",
        "customer_name",
        "discount_value",
    )


@job
def order_csv_ingest(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Ingest order reports from physical lines into the typed ``csv_orders`` table.

    Applies the same rules as the order table. File names can collide across warehouses, so files are
    identified as ``<warehouse>/<file name>``. Excluded files are listed in ``rejected_order_files``.
    """
    folder = OutputFolder(spark, output)
    file_name = concat_ws("/", "account", "file_name").alias("file_name")
    records, short_header_files = parse_order_records(
        read_input(spark, inputs, "export_lines")
    )
    reports = records.withColumns({"row_id": col("line_id"), "file_name": file_name})
    rejected_files = materialize(find_rejected_files(reports), "rejected")
    skipped_files = union_by_name(
        short_header_files.select(
            file_name,
            lit(f"header has under {REPORT_COLUMN_COUNT} cells").alias("reason"),
        ),
        filter_feed_lines(
            find_unreadable_files(spark, inputs, "export_lines"), "order_csv"
        ).select(file_name, "reason"),
    )
    write_csv_report(
        folder, "rejected_order_files", union_by_name(rejected_files, skipped_files)
    )
    orders = parse_orders(
        filter_accepted_rows(reports, rejected_files),
        read_input(spark, inputs, "product_master"),
    )
    return Table(folder, "csv_orders").replace(orders)


def parse_order_records(export_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the data records, null-padded to sixteen columns, and the files rejected for a short header."""
    records = materialize(
        drop_empty_lines(
            merge_multiline_records(filter_feed_lines(export_lines, "order_csv"))
        ),
        "records",
    )
    headers = get_first_lines(records).select(
        *FILE_KEY, "header_id", size(csv_cells("header_text")).alias("header_cells")
    )
    headers = materialize(headers, "headers")
    is_report = col("header_cells") >= REPORT_COLUMN_COUNT
    data_rows = get_lines_after_header(records, headers.filter(is_report)).withColumn(
        "cells", csv_cells("line_text")
    )
    report_columns = (
        get("cells", index).alias(name)
        for index, name in enumerate(ORDER_REPORT_COLUMNS)
    )
    return (
        data_rows.select(
            "line_id",
            "account",
            "file_name",
            "line_count",
            size("cells").alias("cell_count"),
            *report_columns,
        ),
        headers.filter(~is_report).select("account", "file_name", "header_cells"),
    )
