"""Quarterly ERP sales reports built from pivot files, and the full-history master table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, replace, upper, when

from tradeloom.catalog import job
from tradeloom.execution import materialize
from tradeloom.functions.dates import ISO_DATE, parse_date
from tradeloom.functions.periods import month_label, quarter_label
from tradeloom.functions.text import (
    concat_null_as_empty,
    remove_control_chars,
    empty_to_null,
    is_none_of,
    squeeze,
    trim,
)
from tradeloom.operators.choosing import keep_first_per_key
from tradeloom.operators.joins import lookup, join_many_to_many
from tradeloom.parameters import DEFAULT_AS_OF, DEFAULT_NOW, quarter_name, read_quarters
from tradeloom.plans.erp.api import CASH_BEFORE_DELIVERY
from tradeloom.plans.erp.pivot import list_exported_quarters, parse_product_lines
from tradeloom.plans.histories import (
    FROZEN,
    REBUILT,
    origin_label,
    union_frozen_history,
)
from tradeloom.plans.masters import sheet
from tradeloom.sinks.outputs import (
    OutputFolder,
    Table,
    format_quarter_partitions,
    format_run_name,
)
from tradeloom.sources.inputs import compute_input_fingerprint, read_input
from tradeloom.sources.schemas import (
    DATE,
    DOUBLE,
    ERP_DIMENSIONS,
    ERP_MEASURES,
    LONG,
    TIME,
    build_schema,
)

# Intercompany sales and sales to this catch-all segment do not count as trade sales.
GROUP_COMPANIES = ("PT Arvelu Ritel", "PT Belvaru", "CV Tirsanu")
GENERAL_SEGMENT = "GENERAL"
DONE_STATUS = "Sales Done"

ERP_INPUTS = ("export_lines", "erp_orders", "customer_master", "ledger_rows")

REPORT_SCHEMA = build_schema(
    "line_id",
    "order_row_id",
    "report_quarter",
    "created_on",
    *ERP_DIMENSIONS,
    *ERP_MEASURES,
    "invoice_status",
    "sent_at",
    "payment_terms",
    "address",
    "quantity",
    "customer_key",
    "invoice_on",
    line_id=LONG,
    order_row_id=LONG,
    created_on=DATE,
    sent_at=TIME,
    invoice_on=DATE,
    **dict.fromkeys((*ERP_MEASURES, "quantity"), DOUBLE),
)

MASTER_UPPERCASE_COLUMNS = (
    *(name for name in ERP_DIMENSIONS if name != "order_ref"),
    "invoice_status",
    "payment_terms",
    "address",
    "customer_key",
)


@job
def erp_quarter_report(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    quarters: str = "all",
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the ERP sales report for a single quarter, the ``previous`` quarter, a range, or ``all``.

    Each quarter is a partition of ``erp_quarter_reports``; quarters without sales keep the full schema.
    """
    target_quarters = read_quarters(quarters, as_of) or list_exported_quarters(
        read_input(spark, inputs, "export_lines")
    )
    table = _report_table(OutputFolder(spark, output))
    published = table.replace_slices(
        report_from_inputs(spark, inputs, target_quarters),
        also_empty=format_quarter_partitions(target_quarters),
    )
    return table.read(REPORT_SCHEMA, published)


@job
def erp_master_backfill(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    quarters_per_step: int = 4,
    frozen: Sequence[str] = (),
) -> DataFrame:
    """Backfill every quarter's report to pick up backdated entries, and union them into ``erp_master``.

    Each batch of quarters reads the inputs once. A rerun with the same ``now`` and unchanged input
    files skips completed batches. The ``frozen`` Parquet reports supply years that have no pivot
    file, and are retained until a later run specifies replacements.
    """
    folder = OutputFolder(spark, output)
    report_table = _report_table(folder)
    exported_quarters = list_exported_quarters(
        read_input(spark, inputs, "export_lines")
    )
    first_quarter = min([*exported_quarters, quarter_name(now)])
    target_quarters = sorted(
        {*exported_quarters, *read_quarters(f"{first_quarter}..current", now.date())}
    )
    run_id = f"{format_run_name(now)}-{compute_input_fingerprint(spark, inputs, *ERP_INPUTS)}"
    for start in range(0, len(target_quarters), quarters_per_step):
        batch = target_quarters[start : start + quarters_per_step]
        staged = report_table.draft(f"{run_id}-{batch[0]}-{batch[-1]}")
        if not staged.is_written():
            staged.write(
                report_from_inputs(spark, inputs, batch),
                also_empty=format_quarter_partitions(batch),
            )
        if not staged.is_published():
            staged.publish_slices()
    master = master_table(folder)
    staged = master.stage(
        master_rows(union_frozen_history(report_table.read(REPORT_SCHEMA), frozen))
    )
    staged.publish_slices([REBUILT, FROZEN] if frozen else [REBUILT])
    return master.read(REPORT_SCHEMA)


def master_table(folder: OutputFolder) -> Table:
    return Table(
        folder,
        "erp_master",
        sliced_by={"origin": origin_label(), "month": month_label("sent_at")},
    )


def report_from_inputs(
    spark: SparkSession, inputs: str, quarters: list[str] | None = None
) -> DataFrame:
    return build_quarter_report(
        parse_product_lines(read_input(spark, inputs, "export_lines"), quarters),
        read_input(spark, inputs, "erp_orders"),
        read_input(spark, inputs, "customer_master"),
        read_input(spark, inputs, "ledger_rows"),
    )


def build_quarter_report(
    lines: DataFrame,
    erp_orders: DataFrame,
    customer_master: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Join completed trade lines dated in their file's quarter to sent order headers, one row per match.

    Prepaid orders use the ordered quantity, others the delivered quantity. Location comes from the customer master.
    """
    sales = lines.filter(
        (col("order_status") == DONE_STATUS)
        & (quarter_label("created_on") == col("report_quarter"))
        & is_none_of("level1", [GENERAL_SEGMENT])
        & is_none_of("level2", [GENERAL_SEGMENT])
        & is_none_of("customer_name", GROUP_COMPANIES)
    )
    headers = erp_orders.filter("effective_at IS NOT NULL").select(
        "order_ref",
        col("row_id").alias("order_row_id"),
        "invoice_status",
        col("effective_at").alias("sent_at"),
        "payment_terms",
        trim(replace("address", lit("\n"), lit(" "))).alias("address"),
    )
    join_key = _customer_key()
    customers = customer_master.select(
        "row_id", join_key.alias("customer_key"), "customer_state", "customer_city"
    )
    invoices = (
        sheet(ledger, "invoice")
        .groupBy(concat_null_as_empty("so_number", "item_name").alias("line_key"))
        .agg(min_by(parse_date("created_on", ISO_DATE), "row_id").alias("invoice_on"))
    )
    # Materialize first: Spark's ledger-based size estimate is too low for these long keys and would trigger a broadcast.
    invoices = materialize(invoices, "invoices")
    is_prepaid = col("payment_terms") == CASH_BEFORE_DELIVERY

    # Null-safe join: lines with a null order_ref match every header with a null order_ref.
    sent_lines = join_many_to_many(
        sales.drop("customer_state", "customer_city"),
        headers,
        ["order_ref"],
        null_matches=True,
    )
    sent_lines = sent_lines.withColumns(
        {
            "quantity": when(is_prepaid, col("qty_ordered")).otherwise(
                col("qty_delivered")
            ),
            "customer_key": join_key,
        }
    )
    with_locations = lookup(
        sent_lines, keep_first_per_key(customers, ["customer_key"]), ["customer_key"]
    )
    return lookup(
        with_locations,
        invoices,
        {"line_key": concat_null_as_empty("order_ref", "item_name")},
    ).select(*REPORT_SCHEMA.names)


def master_rows(reports: DataFrame) -> DataFrame:
    """Uppercase the label columns. Empty strings become null; literals like ``None`` are not treated as null."""
    return reports.withColumns(
        {name: upper(empty_to_null(name)) for name in MASTER_UPPERCASE_COLUMNS}
    )


def _customer_key() -> Column:
    return squeeze(
        remove_control_chars(
            upper(concat_null_as_empty("customer_name", "address", separator="-"))
        )
    )


def _report_table(folder: OutputFolder) -> Table:
    return Table(folder, "erp_quarter_reports", sliced_by={"quarter": "report_quarter"})
