"""Monthly sell-in report of all offline and marketplace sales, split into partitions of manageable size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, when
from pyspark.sql.types import StructType

from tradeloom.catalog import job
from tradeloom.errors import InputError
from tradeloom.execution import run_concurrently, materialize
from tradeloom.formats import CSV
from tradeloom.functions.periods import month_label, month_part, month_start
from tradeloom.operators.shaping import union_by_name
from tradeloom.parameters import DEFAULT_AS_OF, read_months
from tradeloom.plans.orders.marketplace import marketplace_month_orders
from tradeloom.plans.sell_in.base import SELL_IN_SCHEMA, build_enriched_sales
from tradeloom.sinks.outputs import (
    OutputFolder,
    Table,
    log_metrics,
    format_month_partitions,
)
from tradeloom.sources.schemas import DATE, build_schema

ONLINE = "ONLINE"
OFFLINE_SLICE = "Offline"
DEFAULT_SPLIT_DAYS = (15,)

MONTHLY_SCHEMA = StructType(
    [*build_schema("sales_month", "slice_name", sales_month=DATE), *SELL_IN_SCHEMA]
)


@job
def monthly_sell_in(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    months: str = "all",
    as_of: date = DEFAULT_AS_OF,
    split_days: Sequence[int] = DEFAULT_SPLIT_DAYS,
    dry_run: bool = False,
) -> DataFrame:
    """Build the sell-in report for the given ``months`` (``YYYY-MM``, ``current``, ``prev`` or ``all``).

    For each month, ``monthly_sell_in`` has one CSV partition for offline sales and one per date range
    of online sales, split after each of the ``split_days``. A month is overwritten as a whole once all
    its partitions are written. The order table, delivery report and ERP master are read from ``output``
    if published there, pruned to the requested months. A ``dry_run`` only logs the row counts.
    """
    if not all(1 <= day <= 30 for day in split_days):
        raise InputError("split days must lie between 1 and 30")
    split_days, target_months = sorted(set(split_days)), read_months(months, as_of)
    offline_df, marketplace_df = run_concurrently(
        spark,
        lambda: offline_sales_of(spark, inputs, output, target_months),
        lambda: marketplace_month_orders(
            spark, inputs, output, months=months, as_of=as_of
        ),
    )
    monthly_df = build_monthly_rows(offline_df, marketplace_df, split_days)
    if dry_run:
        counts_df = monthly_df.groupBy(
            concat_ws(" ", month_label("sales_month"), "slice_name")
        ).count()
        log_metrics("monthly_sell_in (dry run)", dict(sorted(counts_df.collect())))
        return monthly_df

    table = monthly_table(OutputFolder(spark, output))
    draft = table.stage(monthly_df)
    month_partitions = (
        draft.slices(depth=1)
        if target_months is None
        else format_month_partitions(target_months)
    )
    slice_names = [
        OFFLINE_SLICE,
        *(f"Online ({part + 1})" for part in range(len(split_days) + 1)),
    ]
    draft.add_empty(
        f"{month}/slice={name}" for month in month_partitions for name in slice_names
    )
    return table.read(MONTHLY_SCHEMA, draft.publish_slices(month_partitions))


def monthly_table(folder: OutputFolder) -> Table:
    partition_columns = {"month": month_label("sales_month"), "slice": "slice_name"}
    return Table(folder, "monthly_sell_in", CSV, sliced_by=partition_columns)


def offline_sales_of(
    spark: SparkSession, inputs: str, output: str | None, months: list[date] | None
) -> DataFrame:
    """Return offline sales for ``months`` (all if ``None``), materialized to avoid replanning a large query."""
    return materialize(
        build_enriched_sales(spark, inputs, output, months), "offline-sales"
    )


def build_monthly_rows(
    offline_df: DataFrame,
    marketplace_df: DataFrame,
    split_days: Sequence[int] = DEFAULT_SPLIT_DAYS,
) -> DataFrame:
    """Union shipped offline sales with online marketplace orders, assigning each row to exactly one partition.

    A sale with a null channel group is treated as offline.
    """
    online_df = marketplace_df.filter(col("channel_group") == ONLINE).withColumns(
        {
            "report_source": lit("MARKETPLACE"),
            "order_no": col("order_number"),
            "customer_name": col("sales_type"),
        }
    )
    online_slice_name = concat(
        lit("Online ("), month_part("sent_on", split_days).cast("string"), lit(")")
    )
    return union_by_name(offline_df.filter("sent_on IS NOT NULL"), online_df).select(
        month_start("sent_on").alias("sales_month"),
        when(col("channel_group") == ONLINE, online_slice_name)
        .otherwise(OFFLINE_SLICE)
        .alias("slice_name"),
        *SELL_IN_SCHEMA.names,
    )
