"""Reporting and staging jobs for the ERP flat export, which has one row per order line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, upper

from tradeloom.catalog import job
from tradeloom.execution import run_concurrently
from tradeloom.formats import CSV
from tradeloom.functions.dates import ISO_DATE, parse_date
from tradeloom.functions.periods import local_day, quarter_label
from tradeloom.functions.text import (
    concat_null_as_empty,
    contains_any,
    empty_to_null,
    or_else,
    squeeze,
    trim,
    upper_trim,
)
from tradeloom.operators.choosing import keep_first_per_key
from tradeloom.operators.joins import lookup, update_on_match
from tradeloom.parameters import DEFAULT_AS_OF, read_quarters
from tradeloom.plans.erp.pivot import GOODS_MARKER
from tradeloom.plans.erp.quarter_report import DONE_STATUS
from tradeloom.plans.erp.scope import read_erp_lines
from tradeloom.plans.masters import sheet
from tradeloom.sinks.listings import write_csv_report
from tradeloom.sinks.outputs import OutputFolder, Table, format_quarter_partitions
from tradeloom.sources.inputs import read_input
from tradeloom.sources.schemas import ERP_DIMENSIONS, ERP_MEASURES

# A segment or customer name containing one of these keywords indicates an intercompany sale.
INTERNAL_SEGMENT_KEYWORDS = ("general", "intercompany")
GROUP_COMPANY_KEYWORDS = ("arvelu", "belvaru", "tirsanu")


@job
def erp_flat_report(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Build the ERP report from the flat export, enriched with order details, invoice date and customer location.

    Publishes the report as a table and as CSV, plus a list of customers missing from the master.
    The ledger and customer master are optional; without them, rows are left unmatched.
    """
    folder = OutputFolder(spark, output)
    report_rows = build_flat_report(
        read_input(spark, inputs, "erp_lines"),
        read_input(spark, inputs, "erp_orders"),
        read_input(spark, inputs, "ledger_rows", optional=True),
        read_input(spark, inputs, "customer_master", optional=True),
    )
    metrics = Observation()
    order_match_rate = avg(col("order_found").cast("int")).alias("share_with_order")
    observed_rows = report_rows.observe(
        metrics, count("*").alias("rows"), order_match_rate
    )
    report = Table(folder, "erp_flat_report").replace(observed_rows.drop("order_found"))
    unmatched = (
        report.filter("customer_matched = 'No'")
        .select("customer_name", "address")
        .distinct()
    )
    run_concurrently(
        spark,
        lambda: Table(folder, "erp_flat_report_csv", CSV).stage(report).publish(),
        lambda: write_csv_report(folder, "erp_flat_unmatched_customers", unmatched),
    )
    folder.report("erp_flat_report", **metrics.get)
    return report


@job
def erp_staging_clean(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    quarters: str = "all",
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Stage the flat export for the warehouse, normalizing text and filling null measures with zero.

    ``erp_staging`` is CSV partitioned by local quarter; only this run's partitions are overwritten.
    """
    staged = stage_erp_lines(read_erp_lines(spark, inputs, quarters, as_of))
    table = Table(
        OutputFolder(spark, output),
        "erp_staging",
        CSV,
        sliced_by={"quarter": "local_quarter"},
    )
    table.replace_slices(
        staged, also_empty=format_quarter_partitions(read_quarters(quarters, as_of))
    )
    return staged


def build_flat_report(
    erp_lines: DataFrame,
    erp_orders: DataFrame,
    ledger: DataFrame,
    customer_master: DataFrame,
) -> DataFrame:
    """Return one row per completed third-party goods line; ``order_found`` flags a matching order header."""
    sales = erp_lines.filter(
        (trim("order_status") == DONE_STATUS)
        & col("item_name").startswith(GOODS_MARKER)
        & ~contains_any("level2", INTERNAL_SEGMENT_KEYWORDS, ignore_case=True)
        & ~contains_any("customer_name", GROUP_COMPANY_KEYWORDS, ignore_case=True)
    )
    headers = erp_orders.select(
        "order_ref",
        col("row_id").alias("order_row_id"),
        "invoice_status",
        col("effective_at").alias("sent_at"),
        "payment_terms",
        empty_to_null(squeeze("address")).alias("address"),
    )
    invoices = (
        sheet(ledger, "invoice")
        .groupBy(upper_trim("so_number").alias("order_key"))
        .agg(F.max(parse_date("created_on", ISO_DATE)).alias("invoice_on"))
    )
    join_key = _customer_key()
    customers = customer_master.select(
        "row_id", join_key.alias("customer_key"), "customer_state", "customer_city"
    )

    deduplicated_headers = keep_first_per_key(headers, ["order_ref"], "order_row_id")
    with_headers = lookup(sales, deduplicated_headers, ["order_ref"], null_matches=True)
    with_invoices = lookup(
        with_headers, invoices, {"order_key": upper_trim("order_ref")}
    ).withColumn("customer_key", join_key)
    with_locations = update_on_match(
        with_invoices,
        keep_first_per_key(customers, ["customer_key"]).drop("row_id"),
        ["customer_key"],
        "matched",
    )
    return with_locations.selectExpr(
        "row_id",
        "ordered_at",
        *ERP_DIMENSIONS,
        *ERP_MEASURES,
        "invoice_status",
        "sent_at",
        "payment_terms",
        "address",
        "qty_delivered AS quantity",
        "customer_key",
        "invoice_on",
        "if(matched, 'Yes', 'No') AS customer_matched",
        "order_row_id IS NOT NULL AS order_found",
    )


def stage_erp_lines(erp_lines: DataFrame) -> DataFrame:
    """Collapse whitespace, uppercase dimensions and fill null measures with zero. This is idempotent."""
    return erp_lines.select(
        "row_id",
        "ordered_at",
        quarter_label(local_day("ordered_at")).alias("local_quarter"),
        *(upper(squeeze(name)).alias(name) for name in ERP_DIMENSIONS),
        *(or_else(name, 0.0).alias(name) for name in ERP_MEASURES),
    )


def _customer_key() -> Column:
    return upper(
        squeeze(concat_null_as_empty("customer_name", "address", separator="-"))
    )
