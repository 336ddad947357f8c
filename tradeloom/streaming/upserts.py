"""Streaming upserts that keep the latest version of each key, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from tradeloom.catalog import job
from tradeloom.functions.numbers import dotted_thousands
from tradeloom.operators.ordering import get_block_id
from tradeloom.operators.shaping import filter_without_pushdown
from tradeloom.plans.retail.daily_windows import parse_line_date, window_end
from tradeloom.plans.shops.exports import (
    EXPORT_VERSION_COLUMNS,
    SHOP_ORDER_KEY,
    filter_order_lines,
)
from tradeloom.sinks.merges import upsert_latest_version
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import stream_input
from tradeloom.sources.lines import filter_feed_lines
from tradeloom.streaming.runner import build_merge_writer, run_streams


@job
def stream_newest_window_upsert(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """For each account and date, upsert the lines from the latest sell-out window containing that date.

    ``newest_window_lines`` is partitioned by date, and each micro-batch rewrites only the affected partitions.
    """
    lines = parse_window_lines(
        stream_input(spark, inputs, "export_lines", files_per_batch)
    )
    table = Table(
        OutputFolder(spark, output),
        "newest_window_lines",
        sliced_by={"day": "sale_date"},
        part_by=get_block_id("line_id"),
        keeps_backups=False,
    )
    merge = upsert_latest_version(
        ["account", "sale_date"], ["window_end", "file_name"], "line_id"
    )
    run_streams(build_merge_writer(lines, table, merge), every_seconds=every_seconds)
    return table.read(lines.schema)


@job
def stream_shop_order_upsert(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert the lines from each marketplace order's latest export into ``current_shop_orders``.

    The table is partitioned by export date. Each micro-batch rewrites the partitions for its own export
    dates and those that previously held its orders, regardless of how the orders are numbered.
    """
    lines = parse_shop_order_lines(
        stream_input(spark, inputs, "shop_orders", files_per_batch)
    )
    table = Table(
        OutputFolder(spark, output),
        "current_shop_orders",
        sliced_by={"exported": to_date("exported_ts")},
        part_by=get_block_id("row_id"),
        keeps_backups=False,
    )
    merge = upsert_latest_version(SHOP_ORDER_KEY, EXPORT_VERSION_COLUMNS, "row_id")
    run_streams(
        build_merge_writer(lines, table, merge, moving_keys=SHOP_ORDER_KEY),
        every_seconds=every_seconds,
    )
    return table.read(lines.schema)


def parse_window_lines(export_lines: DataFrame) -> DataFrame:
    lines = filter_feed_lines(export_lines, "daily").select(
        "line_id",
        "account",
        parse_line_date().alias("sale_date"),
        window_end().alias("window_end"),
        "file_name",
        "line_text",
    )
    return filter_without_pushdown(
        lines, expr("sale_date IS NOT NULL AND window_end IS NOT NULL")
    )


def parse_shop_order_lines(shop_orders: DataFrame) -> DataFrame:
    return filter_order_lines(shop_orders).select(
        "row_id",
        *SHOP_ORDER_KEY,
        *EXPORT_VERSION_COLUMNS,
        "order_status",
        "sku",
        dotted_thousands("ordered_qty").alias("units"),
    )
