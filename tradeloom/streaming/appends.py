"""Append-only streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from tradeloom.catalog import job
from tradeloom.functions.numbers import truncated
from tradeloom.plans.masters import with_product_attributes
from tradeloom.plans.orders.cells import (
    classify_marketplace,
    normalize_marketplace,
    report_time,
)
from tradeloom.sinks.outputs import OutputFolder
from tradeloom.sources.inputs import read_input, stream_input
from tradeloom.streaming.repeats import deduplicate_stream
from tradeloom.streaming.runner import build_append_writer, read_appended, run_streams


@job
def stream_order_ingest(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append incoming order reports to the typed ``streamed_orders`` table with exactly-once semantics."""
    folder = OutputFolder(spark, output)
    reports_df = stream_input(spark, inputs, "order_reports", files_per_batch)
    orders_df = build_sales_lines(
        reports_df, read_input(spark, inputs, "product_master")
    )
    run_streams(
        build_append_writer(orders_df, folder, "streamed_orders"),
        every_seconds=every_seconds,
    )
    return read_appended(folder, "streamed_orders", orders_df.schema)


@job
def stream_duplicate_deliveries(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    remember_for: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate report emails by message key, however often or late they are redelivered.

    Emails are written to ``unique_mails/has_key=true``. Those without a message key cannot be
    deduplicated and go to ``has_key=false``, once per delivery. Keys stay in state indefinitely unless
    ``remember_for`` sets a retention interval, such as ``90 days``. This choice cannot be changed
    for an existing output directory.
    """
    folder = OutputFolder(spark, output)
    emails_df = deduplicate_mails(
        stream_input(spark, inputs, "report_mails", files_per_batch), remember_for
    )
    run_streams(
        build_append_writer(emails_df, folder, "unique_mails", ["has_key"]),
        every_seconds=every_seconds,
    )
    return (
        read_appended(folder, "unique_mails", emails_df.schema)
        .filter("has_key")
        .drop("has_key")
    )


def build_sales_lines(reports_df: DataFrame, product_master_df: DataFrame) -> DataFrame:
    """Build typed sales lines with their product brand, excluding internal and blank rows.

    A stream processes each file in parts, so it cannot reject an entire file.
    """
    sales_df = reports_df.filter(classify_marketplace().isin("valid", "invalid"))
    return with_product_attributes(sales_df, product_master_df, "brand").select(
        "row_id",
        "file_name",
        normalize_marketplace().alias("marketplace"),
        "order_number",
        report_time("order_date").alias("created_on"),
        truncated("ordered_quantity").alias("quantity"),
        "brand",
    )


def deduplicate_mails(
    emails_df: DataFrame, remember_for: str | None = None
) -> DataFrame:
    """Deduplicate emails by message key, keeping those without one. State holds only the keys, not the emails."""
    headers_df = emails_df.select(
        "message_key", "mail_id", "received_at", "sender", "subject"
    )
    fallback_key = when(isnull("message_key"), col("mail_id"))
    deduplicated_df = deduplicate_stream(
        headers_df.withColumn("keyless_id", fallback_key),
        ["message_key", "keyless_id"],
        remember_for,
    )
    return deduplicated_df.select(
        *headers_df.columns, isnotnull("message_key").alias("has_key")
    )
