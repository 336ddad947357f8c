"""Full-history dashboard tables: primary sales, and primary sales combined with all online orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, substring_index
from pyspark.sql.types import StructType

from tradeloom.catalog import job
from tradeloom.execution import run_concurrently
from tradeloom.functions.periods import month_label, month_start
from tradeloom.operators.shaping import conform_to_schema, fill_defaults, union_by_name
from tradeloom.parameters import DEFAULT_AS_OF, read_months
from tradeloom.plans.orders.ingest import (
    ORDER_SCHEMA,
    order_report_ingest,
    order_table,
    sale_day,
)
from tradeloom.plans.orders.marketplace import build_shipped_orders
from tradeloom.plans.sell_in.monthly import (
    MONTHLY_SCHEMA,
    ONLINE,
    build_monthly_rows,
    monthly_sell_in,
    monthly_table,
    offline_sales_of,
)
from tradeloom.sinks.outputs import OutputFolder, Table, format_month_partitions
from tradeloom.sources.inputs import read_input
from tradeloom.sources.schemas import DATE, LONG, build_schema
from tradeloom.sources.text_files import read_csv_by_header

PRIMARY_SCHEMA = StructType(
    [field for field in MONTHLY_SCHEMA if field.name != "slice_name"]
)

COMBINED_SCHEMA = build_schema(
    "brand",
    "category",
    "channel",
    "created_on",
    "city",
    "customer_name",
    "order_number",
    "product_name",
    "quantity",
    "sent_on",
    "sub_channel",
    "item_type",
    "variant_name",
    created_on=DATE,
    sent_on=DATE,
    quantity=LONG,
)


@job
def primary_sales_stack(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    months: str = "prev,current",
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally load the monthly report's CSV partitions into the typed, full-history ``primary`` table.

    Missing months are loaded and the requested ``months`` are rebuilt; all other partitions are
    left untouched. If ``output`` has no monthly report yet, it is built first.
    """
    folder = OutputFolder(spark, output)
    monthly = monthly_table(folder)
    primary = primary_table(folder)
    target_months = read_months(months, as_of)
    if not monthly.exists():
        monthly_sell_in(spark, inputs, str(folder), as_of=as_of)
    source_partitions = set(monthly.slices(depth=1))
    retained_partitions = (
        set()
        if target_months is None
        else set(primary.slices()).difference(format_month_partitions(target_months))
    )
    load_months(monthly, primary, source_partitions - retained_partitions)
    return primary.read(PRIMARY_SCHEMA)


@job
def combined_channel_sales(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Union the stored primary sales and all stored online orders into the dashboard table ``combined``.

    Any source table missing from ``output`` is built first.
    """
    folder = OutputFolder(spark, output)
    orders = order_table(folder)
    primary = primary_table(folder)
    _, offline_df = run_concurrently(
        spark,
        lambda: (
            None if orders.exists() else order_report_ingest(spark, inputs, str(folder))
        ),
        lambda: (
            None if primary.exists() else offline_sales_of(spark, inputs, output, None)
        ),
    )
    orders_df = orders.read(ORDER_SCHEMA)
    if offline_df is not None:
        primary.stage(primary_rows(spark, inputs, offline_df, orders_df)).publish()

    write_metrics = Observation()
    combined_df = combined_rows(primary.read(PRIMARY_SCHEMA), orders_df)
    published_df = combined_table(folder).replace(
        combined_df.observe(write_metrics, count("*").alias("rows_written"))
    )
    folder.report("combined_channel_sales", **write_metrics.get)
    return published_df


def primary_table(folder: OutputFolder) -> Table:
    return Table(folder, "primary", sliced_by={"month": month_label("sales_month")})


def combined_table(folder: OutputFolder) -> Table:
    return Table(folder, "combined", sliced_by={"month": month_label(sale_day())})


def load_months(monthly: Table, primary: Table, months: set[str]) -> None:
    """Overwrite the given month partitions of the primary table from the monthly report.

    The schema has changed over the years. Published partitions have their columns recorded, so they
    are scanned once; adopted files are each read using their own header. Empty files add no rows.
    """
    if not months:
        return
    published_dfs, adopted_files = monthly.read_by_layout(months)
    typed_dfs = [
        fill_defaults(conform_to_schema(df, PRIMARY_SCHEMA)) for df in published_dfs
    ]
    if adopted_files:
        typed_dfs.append(
            cast_to_primary_schema(
                read_csv_by_header(
                    monthly.folder.spark, adopted_files, PRIMARY_SCHEMA.names
                )
            )
        )
    primary.replace_slices(union_by_name(*typed_dfs), months)


def cast_to_primary_schema(raw_df: DataFrame) -> DataFrame:
    """Cast strings to the primary schema. Legacy partitions store integers as ``12.0`` and lack ``sales_month``."""
    integer_columns = {
        field.name: substring_index(field.name, ".", 1)
        for field in PRIMARY_SCHEMA
        if field.dataType == LONG
    }
    typed_df = conform_to_schema(raw_df.withColumns(integer_columns), PRIMARY_SCHEMA)
    return fill_defaults(
        typed_df.withColumn(
            "sales_month", coalesce("sales_month", month_start("sent_on"))
        )
    )


def primary_rows(
    spark: SparkSession, inputs: str, offline_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Build the same rows as a full load, without the CSV round trip."""
    master_dfs = (
        read_input(spark, inputs, name) for name in ("product_master", "master_sheets")
    )
    return fill_defaults(
        build_monthly_rows(
            offline_df, build_shipped_orders(orders_df, *master_dfs)
        ).drop("slice_name")
    )


def combined_rows(primary_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Union primary sales with orders of every status. Shipped marketplace orders appear once from each source."""
    online_df = orders_df.withColumnsRenamed(
        {"shipping_city": "city", "ordered_quantity": "quantity"}
    ).withColumns(
        {
            "channel": lit(ONLINE),
            "customer_name": col("marketplace"),
            "sub_channel": col("marketplace"),
        }
    )
    sell_in_df = primary_df.withColumnRenamed("order_no", "order_number")
    return conform_to_schema(sell_in_df, COMBINED_SCHEMA).unionByName(
        conform_to_schema(online_df, COMBINED_SCHEMA)
    )
