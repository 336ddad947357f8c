"""Offline sell-in: the stock-issue ledger, accounting deliveries and ERP sales in a common schema."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, to_date, upper
from pyspark.sql.types import StructType

from tradeloom.catalog import job
from tradeloom.execution import run_concurrently
from tradeloom.functions.dates import DAY_FIRST, ISO_DATE_OR_TIME, parse_date
from tradeloom.functions.numbers import half_even
from tradeloom.functions.periods import month_start
from tradeloom.functions.text import is_none_of, or_else, replace_each
from tradeloom.operators.choosing import keep_first_per_key
from tradeloom.operators.joins import lookup
from tradeloom.operators.shaping import union_by_name
from tradeloom.plans.erp.quarter_report import (
    REPORT_SCHEMA,
    master_rows,
    master_table,
    report_from_inputs,
)
from tradeloom.plans.histories import add_frozen_field, union_frozen_history
from tradeloom.plans.masters import sheet
from tradeloom.plans.sell_in.deliveries import (
    DELIVERY_SCHEMA,
    delivery_table,
    compute_net_deliveries,
)
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_input
from tradeloom.sources.schemas import (
    CHANNEL_COLUMNS,
    DATE,
    LONG,
    PRODUCT_COLUMNS,
    build_schema,
)

log = logging.getLogger(__name__)

# Sales shipped before this date are in the accounting system, not the ERP.
ERP_START = date(2025, 1, 1)
# Employee sales do not count as sell-in.
EMPLOYEE_MARKER = "EMPLOYE"

SELL_IN_SCHEMA = build_schema(
    "created_on",
    "sent_on",
    "order_no",
    "sales_type",
    "sub_sales_type",
    *CHANNEL_COLUMNS,
    "region_name",
    "province",
    "city",
    "customer_name",
    "payment_terms",
    "customer_key",
    "invoice_on",
    "so_number",
    "qty_sales",
    "revenue",
    "qty_return",
    "report_source",
    "item_name",
    "quantity",
    *PRODUCT_COLUMNS,
    **dict.fromkeys(("created_on", "sent_on", "invoice_on"), DATE),
    **dict.fromkeys(("qty_sales", "revenue", "qty_return", "quantity"), LONG),
)

_CHANNEL_KEY = ("sales_type", "sub_sales_type")
_UPPERCASE_COLUMNS = ("sales_type", "city", "order_no", "customer_name", "item_name")


@job
def sell_in_base(spark: SparkSession, inputs: str) -> DataFrame:
    """Union the three offline sales sources and enrich them with product, region and channel.

    Duplicate keys in the product or channel master cause join fan-out. This is intentional, so that totals
    match what the business has always reported. The number of duplicate keys is logged as a warning.
    """
    return build_enriched_sales(spark, inputs).drop("frozen")


def build_enriched_sales(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    months: list[date] | None = None,
) -> DataFrame:
    """Return the ``sell_in_base`` rows with a ``frozen`` flag, optionally only those shipped in ``months``.

    The delivery report and the ERP master are read from ``output`` if they are published there, in which
    case only the requested months' partitions are scanned. Otherwise they are derived from the inputs.
    """
    folder = None if output is None else OutputFolder(spark, output)
    ledger, product_master, master_sheets = (
        read_input(spark, inputs, name)
        for name in ("ledger_rows", "product_master", "master_sheets")
    )

    def read_or_derive(
        get_table: Callable[[OutputFolder], Table],
        schema: StructType,
        derive: Callable[[], DataFrame],
    ):
        if folder and (table := get_table(folder)).exists():
            return table.read_months(add_frozen_field(schema), months)
        return union_frozen_history(derive(), frozen=())

    def build_sales() -> DataFrame:
        deliveries = read_or_derive(
            delivery_table, DELIVERY_SCHEMA, lambda: compute_net_deliveries(ledger)
        )
        erp_master = read_or_derive(
            master_table,
            REPORT_SCHEMA,
            lambda: master_rows(report_from_inputs(spark, inputs)),
        )
        sales = offline_sales(ledger, deliveries, erp_master)
        filtered_sales = (
            sales
            if months is None
            else sales.filter(month_start("sent_on").isin(months))
        )
        return with_master_attributes(filtered_sales, product_master, master_sheets)

    enriched_sales, duplicate_counts = run_concurrently(
        spark,
        build_sales,
        lambda: count_duplicate_master_keys(product_master, master_sheets),
    )
    for master, count in duplicate_counts.items():
        log.warning(
            "%d repeated key(s) in the %s master will multiply the rows that match them",
            count,
            master,
        )
    return enriched_sales


def compute_source_totals(sales: DataFrame) -> DataFrame:
    """Aggregate row count and quantity by source, ``frozen`` flag, shipment month, channel group and brand."""
    month = month_start("sent_on").alias("sales_month")
    return sales.groupBy(
        "report_source", "frozen", month, "channel_group", "brand"
    ).agg(
        F.count("*").alias("row_count"), or_else(F.sum("quantity"), 0).alias("quantity")
    )


def offline_sales(
    ledger: DataFrame, deliveries: DataFrame, erp_master: DataFrame
) -> DataFrame:
    """Union all offline sales, tagged with their ``report_source``. Columns missing from a source are null."""
    stock_issues = sheet(ledger, "stock_issue").select(
        *(
            parse_date(name, ISO_DATE_OR_TIME, DAY_FIRST).alias(name)
            for name in ("created_on", "sent_on")
        ),
        col("do_number").alias("order_no"),
        "sales_type",
        "city",
        "customer_name",
        "item_name",
        half_even("quantity").alias("quantity"),
        lit(False).alias("frozen"),
    )
    deliveries = deliveries.filter(~col("customer_name").contains(EMPLOYEE_MARKER))
    erp_sales = erp_master.select(
        "created_on",
        to_date("sent_at").alias("sent_on"),
        col("order_ref").alias("order_no"),
        col("level1").alias("sales_type"),
        col("level2").alias("sub_sales_type"),
        replace_each("customer_state", [(" (ID)", "")]).alias("province"),
        col("customer_city").alias("city"),
        "customer_name",
        "payment_terms",
        "customer_key",
        "invoice_on",
        "item_name",
        rint("quantity").try_cast("bigint").alias("quantity"),
        "frozen",
    )
    sources = {
        "STOCK": stock_issues,
        "LEDGER": deliveries.withColumnRenamed("do_number", "order_no").drop("row_id"),
        "ERP": erp_sales.filter(col("sent_on") >= ERP_START),
    }
    sales = union_by_name(
        *(df.withColumn("report_source", lit(name)) for name, df in sources.items())
    )
    return sales.withColumns({name: upper(name) for name in _UPPERCASE_COLUMNS})


def with_master_attributes(
    sales: DataFrame, product_master: DataFrame, master_sheets: DataFrame
) -> DataFrame:
    """Add product, region and channel attributes using null-safe joins. Join keys are not trimmed."""
    areas = sheet(master_sheets, "area").filter(is_none_of("province", ["0"]))
    regions = keep_first_per_key(
        areas.select("row_id", "province", "region_name"), ["province"]
    ).drop("row_id")
    with_product = lookup(
        sales, _build_product_lookup(product_master), ["item_name"], null_matches=True
    )
    with_region = lookup(with_product, regions, ["province"], null_matches=True)
    with_channel = lookup(
        with_region,
        _build_channel_lookup(master_sheets),
        _CHANNEL_KEY,
        null_matches=True,
    )
    return with_channel.select(*SELL_IN_SCHEMA.names, "frozen")


def count_duplicate_master_keys(
    product_master: DataFrame, master_sheets: DataFrame
) -> dict[str, int]:
    """Count duplicate keys in the product and channel masters, omitting any master that has none."""
    keys = union_by_name(
        _build_product_lookup(product_master).select(
            lit("product").alias("master"), "item_name"
        ),
        _build_channel_lookup(master_sheets).select(
            lit("channel").alias("master"), *_CHANNEL_KEY
        ),
    )
    return dict(
        keys.groupBy(*keys.columns)
        .count()
        .filter("count > 1")
        .groupBy("master")
        .count()
        .collect()
    )


def _build_product_lookup(product_master: DataFrame) -> DataFrame:
    """Deduplicate item names before uppercasing them, so names that differ only in case are all kept."""
    return keep_first_per_key(product_master, ["item_name"]).select(
        upper("item_name").alias("item_name"), *PRODUCT_COLUMNS
    )


def _build_channel_lookup(master_sheets: DataFrame) -> DataFrame:
    return sheet(master_sheets, "channel").select(*_CHANNEL_KEY, *CHANNEL_COLUMNS)
