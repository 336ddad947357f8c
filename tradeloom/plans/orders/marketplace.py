"""Prepare shipped marketplace orders for the monthly sell-in report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, to_date, upper

from tradeloom.catalog import job
from tradeloom.functions.periods import month_start
from tradeloom.functions.text import substring_after, replace_each, trim
from tradeloom.operators.choosing import keep_first_per_key
from tradeloom.operators.joins import lookup
from tradeloom.operators.shaping import filter_without_pushdown, require_columns
from tradeloom.parameters import DEFAULT_AS_OF, read_months
from tradeloom.plans.masters import UNKNOWN, sheet
from tradeloom.plans.orders.cells import is_shipped
from tradeloom.plans.orders.ingest import (
    order_table,
    build_orders_from_inputs,
    sale_day,
    filter_by_sale_months,
)
from tradeloom.sinks.outputs import OutputFolder, format_month_partitions
from tradeloom.sources.inputs import read_input
from tradeloom.sources.schemas import CHANNEL_COLUMNS, PRODUCT_COLUMNS

# Item types that count as sales rather than giveaways.
SOLD_ITEM_TYPES = ("ACTIVITY", "REGULER")


@job
def marketplace_month_orders(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    months: str = "all",
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build shipped marketplace orders for the given ``months``, enriched with location, channel and product.

    Covers all months by default. If ``output`` contains the order table, only the matching partitions
    are read. Otherwise the orders are derived from the reports.
    """
    orders = load_orders_for_months(spark, inputs, output, read_months(months, as_of))
    return build_shipped_orders(
        orders,
        read_input(spark, inputs, "product_master"),
        read_input(spark, inputs, "master_sheets"),
    )


def load_orders_for_months(
    spark: SparkSession, inputs: str, output: str | None, months: list[date] | None
) -> DataFrame:
    """Load the orders sold in ``months`` (all if None), using the order table in ``output`` if it exists."""
    if (
        output is not None
        and (table := order_table(OutputFolder(spark, output))).exists()
    ):
        return table.read(
            slices=None if months is None else format_month_partitions(months)
        )
    return filter_by_sale_months(build_orders_from_inputs(spark, inputs), months)


def build_shipped_orders(
    orders: DataFrame, product_master: DataFrame, master_sheets: DataFrame
) -> DataFrame:
    """Return one row per combination of shipped order line and matching channel and product rows.

    Items missing from the product master are kept so that no sales are lost. Gifts and matched items
    with no item type are dropped.
    """
    require_columns(orders.columns, ["sent_on"], "the order table")
    shipped = orders.filter(is_shipped()).select(
        "row_id",
        to_date("created_on").alias("created_on"),
        sale_day().alias("sent_on"),
        replace_each(substring_after("marketplace", "_"), [("NEXUS", "ENDORSE")]).alias(
            "sales_type"
        ),
        "order_number",
        "item_name",
        col("ordered_quantity").alias("quantity"),
        "unit_price",
        "shipping_postcode",
    )
    postcodes = sheet(master_sheets, "postcode").select(
        "row_id", trim("postcode").alias("postcode"), "province", "city"
    )
    postcode_lookup = keep_first_per_key(
        postcodes.filter("postcode != ''"), ["postcode"]
    ).drop("row_id")
    channels = sheet(master_sheets, "channel").select(
        trim("sales_type").alias("sales_type"), *CHANNEL_COLUMNS
    )
    products = product_master.select(
        *(upper(name).alias(name) for name in ("item_name", *PRODUCT_COLUMNS)),
        lit(True).alias("in_master"),
    )

    with_location = lookup(
        filter_without_pushdown(shipped, isnotnull("sent_on")),
        postcode_lookup,
        {"postcode": "shipping_postcode"},
    )
    enriched = lookup(
        lookup(with_location, channels, ["sales_type"]), products, ["item_name"]
    )
    return (
        enriched.filter(isnull("in_master") | col("item_type").isin(*SOLD_ITEM_TYPES))
        .fillna(UNKNOWN, ["province", "city"])
        .select(
            "row_id",
            month_start("sent_on").alias("sales_month"),
            "created_on",
            "sent_on",
            "sales_type",
            "order_number",
            "item_name",
            "quantity",
            "unit_price",
            "province",
            "city",
            *CHANNEL_COLUMNS,
            *PRODUCT_COLUMNS,
        )
    )
