"""ERP order header exports: parsed from the JSON API, and written as canonical CSV for downstream systems."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, inline, sha2, to_date, upper

from tradeloom.catalog import job
from tradeloom.execution import run_concurrently
from tradeloom.formats import CSV
from tradeloom.functions.api_records import (
    parse_json_objects,
    member_number,
    member_text,
)
from tradeloom.functions.dates import ISO_TIME, parse_time
from tradeloom.functions.delimited import csv_record
from tradeloom.functions.numbers import plain_decimal
from tradeloom.functions.periods import local_day, quarter_label
from tradeloom.functions.text import empty_to_null, map_codes
from tradeloom.parameters import DEFAULT_AS_OF, read_quarters
from tradeloom.sinks.outputs import OutputFolder, Table, format_quarter_partitions
from tradeloom.sources.inputs import read_input
from tradeloom.sources.lines import filter_feed_lines

API_FIELDS = (
    "name",
    "date_order",
    "partner_id",
    "payment_term_id",
    "amount_total",
    "state",
)

# Maps ERP order state codes to the labels shown in the ERP UI.
STATE_LABELS = {
    "draft": "Quotation",
    "sent": "Quotation Sent",
    "sale": "Sales Order",
    "done": "Sales Done",
    "cancel": "Cancelled",
}

CASH_BEFORE_DELIVERY = "CBD"
CANONICAL_COLUMNS = (
    "order_ref",
    "customer_name",
    "address",
    "total",
    "sent_on",
    "cash_before_delivery",
)


@job
def erp_api_export(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    quarters: str = "all",
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Flatten the ERP's JSON order records and publish them partitioned by local quarter.

    ``quarters`` is a single quarter, a range like ``2026Q1..2026Q3``, or ``all``. Lines that are not valid
    JSON objects, such as the end of a truncated download, are written to ``erp_api_quarantine``.
    """
    folder = OutputFolder(spark, output)
    lines = filter_feed_lines(read_input(spark, inputs, "export_lines"), "erp_api")
    target_quarters = read_quarters(quarters, as_of)
    orders = (
        parse_api_orders(lines)
        if target_quarters is None
        else parse_api_orders(lines).filter(col("local_quarter").isin(target_quarters))
    )
    malformed_lines = lines.filter(
        get(parse_json_objects("line_text", API_FIELDS), 0).isNull()
    )
    table = Table(folder, "erp_api_orders", sliced_by={"quarter": "local_quarter"})
    published, _ = run_concurrently(
        spark,
        lambda: table.replace_slices(
            orders, also_empty=format_quarter_partitions(target_quarters)
        ),
        lambda: Table(folder, "erp_api_quarantine", keeps_backups=False).replace(
            malformed_lines
        ),
    )
    return table.read(orders.schema, published)


@job
def canonical_csv_export(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Export orders as canonical CSV, with a SHA-256 row hash that is reproducible across engines."""
    formatted_orders = format_canonical_columns(read_input(spark, inputs, "erp_orders"))
    Table(OutputFolder(spark, output), "erp_orders_csv", CSV).stage(
        formatted_orders.drop("row_id")
    ).publish()
    records = formatted_orders.select(
        "row_id", csv_record(*CANONICAL_COLUMNS).alias("csv_record")
    )
    return records.withColumn("row_digest", sha2("csv_record", 256))


def parse_api_orders(lines: DataFrame) -> DataFrame:
    raw_fields = lines.select(
        "line_id", "account", inline(parse_json_objects("line_text", API_FIELDS))
    )
    parsed_fields = raw_fields.withColumns(
        {name: member_text(col(name)) for name in API_FIELDS if name != "amount_total"}
    )
    return parsed_fields.withColumn(
        "ordered_utc", parse_time("date_order", ISO_TIME)
    ).select(
        "line_id",
        "account",
        col("name").alias("order_ref"),
        "ordered_utc",
        local_day("ordered_utc").alias("local_day"),
        quarter_label(local_day("ordered_utc")).alias("local_quarter"),
        col("partner_id").alias("customer_name"),
        col("payment_term_id").alias("payment_terms"),
        member_number(col("amount_total")).alias("total"),
        map_codes("state", STATE_LABELS).alias("order_status"),
    )


def format_canonical_columns(erp_orders: DataFrame) -> DataFrame:
    """Format the export columns as strings, using null for empty CSV fields."""
    return erp_orders.select(
        "row_id",
        *(
            empty_to_null(name).alias(name)
            for name in ("order_ref", "customer_name", "address")
        ),
        plain_decimal("total").alias("total"),
        to_date("effective_at").cast("string").alias("sent_on"),
        upper((col("payment_terms") == CASH_BEFORE_DELIVERY).cast("string")).alias(
            "cash_before_delivery"
        ),
    )
