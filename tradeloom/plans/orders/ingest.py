"""Ingest valid lines from accepted warehouse reports into a typed order table with product attributes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    min_by,
    to_date,
    upper,
    when,
)

from tradeloom.catalog import job
from tradeloom.execution import run_concurrently, materialize
from tradeloom.functions.numbers import truncated
from tradeloom.functions.periods import month_label, month_start
from tradeloom.functions.text import join_lines, or_else, trim
from tradeloom.operators.choosing import collect_examples
from tradeloom.operators.joins import anti_join, lookup, match
from tradeloom.operators.shaping import union_by_name
from tradeloom.parameters import DEFAULT_AS_OF, read_months
from tradeloom.plans.masters import build_product_lookup
from tradeloom.plans.orders.cells import (
    is_known_marketplace,
    classify_marketplace,
    report_time,
)
from tradeloom.sinks.outputs import OutputFolder, Table, format_month_partitions
from tradeloom.sources.inputs import read_input, find_unreadable_files
from tradeloom.sources.schemas import LONG, PRODUCT_COLUMNS, TIME, build_schema

log = logging.getLogger(__name__)

_UPPERCASE_COLUMNS = (
    "file_name",
    "marketplace",
    "item_name",
    "order_status",
    "customer_name",
    "shipping_city",
)
_CASE_PRESERVED_COLUMNS = ("order_number", "item_upc", "shipping_postcode")
_INTEGER_COLUMNS = ("ordered_quantity", "unit_price", "discount_value")
_ROW_CLASSES = ("internal", "blank", "valid", "invalid")
MAX_BAD_VALUE_EXAMPLES = 10

ORDER_SCHEMA = build_schema(
    "row_id",
    "file_name",
    "marketplace",
    "created_on",
    "sent_on",
    "order_number",
    "item_upc",
    "item_name",
    "order_status",
    "customer_name",
    "shipping_city",
    "shipping_postcode",
    *_INTEGER_COLUMNS,
    *PRODUCT_COLUMNS,
    "dispatched_on",
    "delivered_on",
    **dict.fromkeys(("row_id", *_INTEGER_COLUMNS), LONG),
    **dict.fromkeys(("created_on", "sent_on", "dispatched_on", "delivered_on"), TIME),
)


@job
def order_report_ingest(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    months: str = "all",
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest the warehouses' order reports into one validated, typed order table.

    Reads the landed table, falling back to the raw CSV files with their sixteen string columns.
    A single unknown marketplace indicates that a file is not a valid order report, so all its rows go
    to ``order_quarantine`` with the reason; each unreadable raw file adds one row there. Accepted rows
    overwrite ``orders``, or only its partitions for the given ``months``. If no rows remain, the table
    is left unchanged.
    """
    folder = OutputFolder(spark, output)
    target_months = read_months(months, as_of)
    reports = read_input(spark, inputs, "order_reports")
    rejected_files = materialize(find_rejected_files(reports), "rejected")
    orders = parse_orders(
        filter_accepted_rows(reports, rejected_files),
        read_input(spark, inputs, "product_master"),
    )
    table = order_table(folder)
    quarantine_table = Table(folder, "order_quarantine", keeps_backups=False)
    quarantined_rows = union_by_name(
        match(reports, rejected_files, ["file_name"]),
        find_unreadable_files(spark, inputs, "order_reports"),
    )
    staged, _ = run_concurrently(
        spark,
        lambda: table.stage(filter_by_sale_months(orders, target_months)),
        lambda: quarantine_table.stage(quarantined_rows).publish(),
    )
    if not staged.slices():
        log.warning("no order row remains; %s is left as it was", table.path)
    elif target_months is None:
        staged.publish()
    else:
        staged.publish_slices(retire=format_month_partitions(target_months))
    return staged.read()


@job
def order_report_validation(spark: SparkSession, inputs: str) -> DataFrame:
    """Validate each order report, returning its status, row counts by class and sample invalid values."""
    return validate_reports(read_input(spark, inputs, "order_reports"))


def order_table(folder: OutputFolder) -> Table:
    """Return the order table, partitioned by sale month."""
    return Table(folder, "orders", sliced_by={"month": month_label(sale_day())})


def sale_day() -> Column:
    """Return the sale date: ``sent_on``, falling back to ``created_on``."""
    return to_date(coalesce("sent_on", "created_on"))


def filter_by_sale_months(sales: DataFrame, months: list[date] | None) -> DataFrame:
    """Filter sales to ``months``, given as month start dates. Return all sales if it is None."""
    return (
        sales if months is None else sales.filter(month_start(sale_day()).isin(months))
    )


def build_orders_from_inputs(spark: SparkSession, inputs: str) -> DataFrame:
    reports = read_input(spark, inputs, "order_reports")
    return parse_orders(
        filter_accepted_rows(reports), read_input(spark, inputs, "product_master")
    )


def filter_accepted_rows(
    reports: DataFrame, rejected_files: DataFrame | None = None
) -> DataFrame:
    """Keep known-marketplace rows from accepted files. Pass ``rejected_files`` to avoid recomputing it."""
    rejected_files = (
        materialize(find_rejected_files(reports), "rejected")
        if rejected_files is None
        else rejected_files
    )
    return anti_join(
        reports.filter(is_known_marketplace()), rejected_files, ["file_name"]
    )


def parse_orders(
    accepted_rows: DataFrame, product_master: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Parse rows into the order schema, followed by the passthrough columns in ``also``. Duplicates are kept.

    ``sent_on`` is the delivery date, falling back to the dispatch date and then the scheduled date. The
    first non-empty value is used even if it cannot be parsed.
    """
    typed = accepted_rows.select(
        "row_id",
        *also,
        *(upper(join_lines(or_else(name))).alias(name) for name in _UPPERCASE_COLUMNS),
        *(join_lines(or_else(name)).alias(name) for name in _CASE_PRESERVED_COLUMNS),
        *(truncated(name).alias(name) for name in _INTEGER_COLUMNS),
        report_time("order_date").alias("created_on"),
        report_time("dispatch_date").alias("dispatched_on"),
        report_time("delivery_date").alias("delivered_on"),
        "delivery_date",
        "dispatch_date",
        "scheduled_date",
    )
    sent_on = (
        when(col("delivery_date") != "", col("delivered_on"))
        .when(col("dispatch_date") != "", col("dispatched_on"))
        .otherwise(report_time("scheduled_date"))
    )
    products = build_product_lookup(product_master).filter("item_key != ''")
    enriched = lookup(
        typed.withColumn("sent_on", sent_on),
        products,
        {"item_key": "item_name"},
        prunable=True,
    )
    return enriched.select(*ORDER_SCHEMA.names, *also)


def find_rejected_files(reports: DataFrame) -> DataFrame:
    """Return the ``file_name`` and rejection ``reason`` for each report with an unknown marketplace."""
    first_value = min_by(trim("marketplace"), "first_row_id")
    reason = format_string(
        "%d row(s) name an unknown marketplace, first '%s'",
        F.sum("row_count"),
        first_value,
    )
    return (
        _count_rows_by_marketplace(reports)
        .filter("row_class = 'invalid'")
        .groupBy("file_name")
        .agg(reason.alias("reason"))
    )


def validate_reports(reports: DataFrame) -> DataFrame:
    counts = _count_rows_by_marketplace(reports)
    totals = counts.groupBy("file_name").agg(
        F.sum("row_count").alias("row_count"),
        *(
            expr(
                f"sum(if(row_class = '{row_class}', row_count, 0)) AS {row_class}_rows"
            )
            for row_class in _ROW_CLASSES
        ),
    )
    invalid_values = (
        counts.filter("row_class = 'invalid'")
        .groupBy("file_name", trim("marketplace").alias("value"))
        .agg(F.min("first_row_id").alias("first_row_id"))
    )
    bad_value_examples = collect_examples(
        invalid_values,
        ["file_name"],
        "value",
        order="first_row_id",
        count=MAX_BAD_VALUE_EXAMPLES,
        separator="|",
        name="bad_values",
    )
    return lookup(totals, bad_value_examples, ["file_name"]).withColumns(
        {"bad_values": or_else("bad_values"), "accepted": col("invalid_rows") == 0}
    )


def _count_rows_by_marketplace(reports: DataFrame) -> DataFrame:
    return (
        reports.groupBy("file_name", "marketplace")
        .agg(count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
        .withColumn("row_class", classify_marketplace())
    )
