"""The accounting system's delivery report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    expr,
    isnotnull,
    min_by,
    upper,
)

from tradeloom.catalog import job
from tradeloom.functions.dates import (
    DAY_FIRST,
    ISO_DATE,
    DAY_MONTH_NAME_DATE,
    parse_date,
)
from tradeloom.functions.numbers import half_even
from tradeloom.functions.periods import month_label
from tradeloom.functions.text import (
    contains_any,
    is_none_of,
    or_else,
    replace_each,
    trim,
)
from tradeloom.operators.choosing import keep_first_per_key
from tradeloom.operators.joins import lookup
from tradeloom.parameters import DEFAULT_AS_OF
from tradeloom.plans.histories import (
    FROZEN,
    REBUILT,
    origin_label,
    union_frozen_history,
)
from tradeloom.plans.masters import sheet
from tradeloom.sinks.commits import filter_partitions
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_input
from tradeloom.sources.schemas import DATE, LONG, build_schema

# Normalize accounting's sales types, which are numbered and, if online, prefixed. Applied in order.
SALES_TYPE_REPLACEMENTS = (
    *((f"{number:02d}. ", "") for number in range(1, 12)),
    ("Ecommerce - Klip", "KlipShop"),
    ("Ecommerce - ", ""),
)

# Intercompany customers: the trading company is matched exactly, the retail companies by substring.
OWN_TRADING_COMPANY = "PT ARVELU NIAGA"
OWN_RETAIL_COMPANIES = "ARVELU RITEL"

DELIVERY_SCHEMA = build_schema(
    "row_id",
    "created_on",
    "sent_on",
    "so_number",
    "do_number",
    "sales_type",
    "customer_name",
    "city",
    "item_name",
    "qty_sales",
    "revenue",
    "qty_return",
    "quantity",
    created_on=DATE,
    sent_on=DATE,
    **dict.fromkeys(("row_id", "qty_sales", "revenue", "qty_return", "quantity"), LONG),
)

_RETURN_KEY = ("do_number", "customer_name", "item_name")


@job
def deliveries_net_returns(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    frozen: Sequence[str] = (),
) -> DataFrame:
    """Build the deduplicated delivery report, net of returns and excluding intercompany customers.

    Each run overwrites all years of ``deliveries`` except published years before the ``as_of`` year,
    which are closed accounting periods. The ``frozen`` Parquet reports backfill years that have no
    raw data and are retained until a later run supplies others.
    """
    table = delivery_table(OutputFolder(spark, output))
    published_partitions = filter_partitions(table.slices(depth=2), [REBUILT])
    closed_partitions = [
        name
        for name in published_partitions
        if name < f"{REBUILT}/year={as_of.year:04d}"
    ]
    deliveries_df = compute_net_deliveries(read_input(spark, inputs, "ledger_rows"))
    open_years_df = deliveries_df.filter(
        is_none_of(_year(), [name.rpartition("=")[2] for name in closed_partitions])
    )
    replaced_partitions = {
        *published_partitions,
        *([FROZEN] if frozen else []),
    }.difference(closed_partitions)
    table.stage(union_frozen_history(open_years_df, frozen)).publish_slices(
        retire=replaced_partitions
    )
    return table.read(DELIVERY_SCHEMA)


def delivery_table(folder: OutputFolder) -> Table:
    """Return the ``deliveries`` table, partitioned by origin, booking year and month sent."""
    partition_columns = {
        "origin": origin_label(),
        "year": _year(),
        "month": month_label("sent_on"),
    }
    return Table(folder, "deliveries", sliced_by=partition_columns)


def compute_net_deliveries(ledger_df: DataFrame) -> DataFrame:
    """Return one row per delivery order and item, net of the first matching return.

    Step order matters: filtering a row out before deduplication lets the next row with the same
    key be selected, while filtering it out afterwards removes the key entirely.
    """
    deliveries_df = (
        sheet(ledger_df, "delivery")
        .drop("sheet", "return_number")
        .withColumns(
            {
                "sales_type": upper(
                    replace_each("sales_type", SALES_TYPE_REPLACEMENTS)
                ),
                "line_key": concat("do_number", upper("item_name")),
            }
        )
    )
    customer = upper("customer_name")
    filtered_df = deliveries_df.filter(
        isnotnull("sales_type") & is_none_of(customer, [OWN_TRADING_COMPANY])
    )
    external_df = keep_first_per_key(filtered_df, ["line_key"]).filter(
        ~contains_any(customer, [OWN_RETAIL_COMPANIES])
        & (col("sales_type") != "SALES TYPE")
    )
    returns_df = (
        sheet(ledger_df, "return")
        .filter(is_none_of("created_on", ["Date"]))
        .groupBy(*_RETURN_KEY)
        .agg(min_by(_parse_accounting_integer("quantity"), "row_id").alias("returned"))
    )
    joined_df = lookup(external_df, returns_df, _RETURN_KEY, null_matches=True).select(
        "row_id",
        *(
            parse_date(trim(name), DAY_FIRST, ISO_DATE, DAY_MONTH_NAME_DATE).alias(name)
            for name in ("created_on", "sent_on")
        ),
        "so_number",
        "do_number",
        "sales_type",
        *(upper(name).alias(name) for name in ("customer_name", "city", "item_name")),
        _parse_accounting_integer("quantity").alias("qty_sales"),
        _parse_accounting_integer("price").alias("revenue"),
        or_else("returned", 0).alias("qty_return"),
    )
    return joined_df.withColumn("quantity", expr("qty_sales - qty_return"))


def _parse_accounting_integer(column_name: str) -> Column:
    """Parse an accounting number with comma thousands separators, rounding half to even."""
    return half_even(replace_each(column_name, [(",", "")]))


def _year() -> Column:
    return date_format("created_on", "yyyy")
