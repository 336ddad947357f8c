"""The data warehouse's two order tables: current order lines, and the daily report built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, to_date, when

from tradeloom.catalog import job
from tradeloom.functions.text import or_else, trim
from tradeloom.operators.choosing import keep_latest_version
from tradeloom.plans.masters import UNKNOWN
from tradeloom.plans.orders.ingest import filter_accepted_rows, parse_orders
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_input

_PRODUCT_ATTRIBUTES = ("brand", "category", "product_name")


@job
def warehouse_order_report(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Refresh the warehouse's internal order table, then the order report built on it.

    The order table is not deduplicated, so an order received in two reports appears twice.
    ``warehouse_order_lines`` keeps only the lines from each order's latest report, and
    ``warehouse_order_report`` aggregates them by day, marketplace, status and product. Both are
    fully refreshed, and the report is built only after the lines are published.
    """
    folder = OutputFolder(spark, output)
    lines = get_latest_order_lines(
        read_input(spark, inputs, "order_reports"),
        read_input(spark, inputs, "product_master"),
    )
    stored_lines = Table(folder, "warehouse_order_lines").replace(lines)
    return Table(folder, "warehouse_order_report").replace(
        build_daily_order_report(stored_lines)
    )


def get_latest_order_lines(reports: DataFrame, product_master: DataFrame) -> DataFrame:
    """Return each order's typed lines from the latest accepted report that contains it.

    Lines without an order number cannot be deduplicated across reports, so they are all kept.
    """
    fallback_key = when(or_else("order_number") == "", col("row_id"))
    lines = filter_accepted_rows(reports).withColumns(
        {"channel": trim("marketplace"), "lone_line": fallback_key}
    )
    latest_lines = keep_latest_version(
        lines, ["order_number", "channel", "lone_line"], ["landed_at", "file_name"]
    )
    return parse_orders(latest_lines, product_master)


def build_daily_order_report(lines: DataFrame) -> DataFrame:
    """Aggregate order lines by day, marketplace, status and product.

    ``delivery_days`` is the total days from order to delivery across the ``delivered_lines``.
    """
    gross_revenue = F.sum(expr("ordered_quantity * unit_price"))
    delivery_days = datediff(to_date("delivered_on"), to_date("created_on"))
    return lines.groupBy(
        to_date("created_on").alias("order_day"),
        trim("marketplace").alias("marketplace"),
        trim("order_status").alias("order_status"),
        *(or_else(name, UNKNOWN).alias(name) for name in _PRODUCT_ATTRIBUTES),
    ).agg(
        count("*").alias("line_count"),
        F.sum("ordered_quantity").alias("quantity"),
        gross_revenue.alias("gross_revenue"),
        F.sum("discount_value").alias("discount"),
        (gross_revenue - F.sum("discount_value")).alias("net_revenue"),
        count(delivery_days).alias("delivered_lines"),
        or_else(F.sum(delivery_days), 0).alias("delivery_days"),
    )
