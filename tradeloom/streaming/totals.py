"""Streaming aggregations. Spark keeps one state row per group, and each micro-batch writes the updated rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    inline,
    isnotnull,
    isnull,
    to_date,
)

from tradeloom.catalog import job
from tradeloom.errors import InputError
from tradeloom.functions.numbers import truncated
from tradeloom.functions.periods import (
    local_day,
    month_label,
    ten_day_end,
    ten_day_number,
    ten_day_start,
)
from tradeloom.functions.text import first_match, or_else
from tradeloom.operators.shaping import filter_without_pushdown, records
from tradeloom.parameters import DATA_LAG_DAYS
from tradeloom.plans.erp.pivot import EMPTY_LABEL
from tradeloom.plans.orders.cells import normalize_marketplace, order_day
from tradeloom.sinks.merges import upsert_by_key
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import stream_input
from tradeloom.streaming.runner import (
    build_append_writer,
    build_merge_writer,
    run_streams,
)

ROLLING_WINDOW_DAYS = (3, 7, 14)
SHORTEST_MONTH_DAYS = 28


@job
def stream_daily_totals(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert totals per order day and marketplace into ``daily_order_totals`` on every micro-batch."""
    totals = aggregate_daily_totals(
        stream_input(spark, inputs, "order_reports", files_per_batch)
    )
    table = _get_monthly_table(OutputFolder(spark, output), "daily_order_totals")
    writer = build_merge_writer(
        totals, table, upsert_by_key(["order_day", "marketplace"])
    )
    run_streams(writer, every_seconds=every_seconds)
    return table.read(totals.schema)


@job
def stream_rolling_windows(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    window_days: Sequence[int] = ROLLING_WINDOW_DAYS,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain rolling totals per item (3, 7 and 14 days by default), sliding by one day.

    The streaming aggregation is written to ``daily_item_totals``. After each micro-batch, the affected
    month partitions of ``rolling_item_totals`` are recomputed from that table. Using sliding windows
    in the stream itself would duplicate every order line and state row 24 times.
    """
    if min(window_days, default=0) < 1:
        raise InputError("every window must cover at least one day")
    folder = OutputFolder(spark, output)
    totals = daily_item_totals(
        stream_input(spark, inputs, "order_reports", files_per_batch)
    )
    daily_table = _get_monthly_table(folder, "daily_item_totals")
    rolling_table = _get_monthly_table(folder, "rolling_item_totals", "window_end")
    max_month_offset = math.ceil((max(window_days) - 1) / SHORTEST_MONTH_DAYS)

    def refresh_windows(updated_partitions: list[str]) -> None:
        end_months = {
            _partition_to_month_index(name) + offset
            for name in updated_partitions
            for offset in range(max_month_offset + 1)
        }
        source_partitions = {
            _month_index_to_partition(month - offset)
            for month in end_months
            for offset in range(max_month_offset + 1)
        }
        is_affected = (12 * F.year("window_end") + F.month("window_end") - 1).isin(
            end_months
        )
        rolling_totals = aggregate_rolling_windows(
            daily_table.read(totals.schema, sorted(source_partitions)), window_days
        )
        rolling_table.replace_slices(
            filter_without_pushdown(rolling_totals, is_affected)
        )

    writer = build_merge_writer(
        totals,
        daily_table,
        upsert_by_key(["order_day", "item_upc"]),
        then=refresh_windows,
    )
    run_streams(writer, every_seconds=every_seconds)
    return rolling_table.read(aggregate_rolling_windows(totals, window_days).schema)


@job
def stream_ten_day_totals(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``ten_day_trade_totals`` per team and local ten-day period. Only changed periods are rewritten."""
    totals = aggregate_ten_day_totals(
        stream_input(spark, inputs, "erp_lines", files_per_batch)
    )
    table = _get_period_table(OutputFolder(spark, output), "ten_day_trade_totals")
    writer = build_merge_writer(totals, table, upsert_by_key(["period_start", "team"]))
    run_streams(writer, every_seconds=every_seconds)
    return table.read(totals.schema)


@job
def stream_late_horizon(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Aggregate orders per ten-day period, treating rows that arrive over two days after it ends as late.

    ``period_order_totals`` holds separate on-time and late totals. Late and undated rows are appended
    to ``diverted_orders``, in the ``arrival=late`` and ``arrival=undated`` partitions.
    """
    folder = OutputFolder(spark, output)
    orders = with_arrival_status(
        stream_input(spark, inputs, "order_reports", files_per_batch)
    )
    totals = aggregate_arrival_totals(orders)
    table = _get_period_table(folder, "period_order_totals")
    run_streams(
        build_merge_writer(totals, table, upsert_by_key(["period_start"])),
        build_append_writer(
            filter_without_pushdown(orders, col("arrival") != "on_time"),
            folder,
            "diverted_orders",
            ["arrival"],
        ),
        every_seconds=every_seconds,
    )
    return table.read(totals.schema)


def aggregate_daily_totals(reports: DataFrame) -> DataFrame:
    lines = _parse_dated_orders(reports).withColumns(
        {"marketplace": normalize_marketplace(), "price": truncated("unit_price")}
    )
    return lines.groupBy("order_day", "marketplace").agg(
        *_build_count_and_quantity_aggs(), expr("sum(units * price) AS revenue")
    )


def daily_item_totals(reports: DataFrame) -> DataFrame:
    return (
        _parse_dated_orders(reports.filter("item_upc IS NOT NULL"))
        .groupBy("order_day", "item_upc")
        .agg(*_build_count_and_quantity_aggs())
    )


def aggregate_rolling_windows(
    daily_totals: DataFrame, window_days: Sequence[int] = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Sum daily totals into every window that covers the day, including windows ending after the last order."""
    window_offsets = records(
        *(
            {"window_days": days, "ahead": offset}
            for days in set(window_days)
            for offset in range(days)
        )
    )
    return (
        daily_totals.select("*", inline(window_offsets))
        .groupBy(
            "item_upc",
            "window_days",
            date_add("order_day", "ahead").alias("window_end"),
        )
        .agg(F.sum("row_count").alias("row_count"), F.sum("quantity").alias("quantity"))
    )


def aggregate_ten_day_totals(erp_lines: DataFrame) -> DataFrame:
    """Aggregate by period and team. Periods vary from 8 to 11 days, so they are grouping keys, not time windows."""
    measures = ("qty_ordered", "qty_delivered")
    totals = (
        erp_lines.filter("ordered_at IS NOT NULL")
        .withColumn("day", local_day("ordered_at"))
        .groupBy(
            ten_day_start("day").alias("period_start"),
            or_else("team", EMPTY_LABEL).alias("team"),
        )
        .agg(
            count("*").alias("row_count"),
            *(or_else(F.sum(name), 0.0).alias(name) for name in measures),
        )
    )
    period_columns = (
        ten_day_end("period_start").alias("period_end"),
        ten_day_number("period_start").alias("period_no"),
    )
    return totals.select(
        "period_start", "team", *period_columns, "row_count", *measures
    )


def with_arrival_status(reports: DataFrame) -> DataFrame:
    """Label rows as on time, late or undated. Lateness uses ``landed_at``, so unlike a watermark it ignores batch order."""
    is_late = datediff(to_date("landed_at"), ten_day_end("order_day")) > DATA_LAG_DAYS
    arrival_status = first_match(
        [(isnull("order_day"), "undated"), (is_late, "late")], "on_time"
    )
    return reports.withColumn("order_day", order_day()).withColumn(
        "arrival", arrival_status
    )


def aggregate_arrival_totals(orders: DataFrame) -> DataFrame:
    agg_exprs = [
        expr(sql_expr)
        for status in ("on_time", "late")
        for sql_expr in (
            f"count_if(arrival = '{status}') AS {status}_rows",
            f"sum(if(arrival = '{status}', units, 0)) AS {status}_quantity",
        )
    ]
    dated_orders = filter_without_pushdown(orders, isnotnull("order_day")).withColumn(
        "units", truncated("ordered_quantity")
    )
    period_columns = (
        ten_day_start("order_day").alias("period_start"),
        ten_day_end("order_day").alias("period_end"),
    )
    return dated_orders.groupBy(*period_columns).agg(*agg_exprs)


def _parse_dated_orders(reports: DataFrame) -> DataFrame:
    parsed_orders = reports.withColumns(
        {"order_day": order_day(), "units": truncated("ordered_quantity")}
    )
    return filter_without_pushdown(parsed_orders, isnotnull("order_day"))


def _build_count_and_quantity_aggs() -> list[Column]:
    return [count("*").alias("row_count"), F.sum("units").alias("quantity")]


def _get_monthly_table(
    folder: OutputFolder, name: str, date_column: str = "order_day"
) -> Table:
    return Table(
        folder, name, sliced_by={"month": month_label(date_column)}, keeps_backups=False
    )


def _partition_to_month_index(partition_name: str) -> int:
    year, month = partition_name.removeprefix("month=").split("-")
    return 12 * int(year) + int(month) - 1


def _month_index_to_partition(month_index: int) -> str:
    return f"month={month_index // 12:04d}-{month_index % 12 + 1:02d}"


def _get_period_table(folder: OutputFolder, name: str) -> Table:
    return Table(
        folder,
        name,
        sliced_by={"period": "period_start"},
        part_by="period_start",
        keeps_backups=False,
    )
