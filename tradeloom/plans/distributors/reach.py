"""Distribution channel metrics: distributor inventory build-up and outlet reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    isnotnull,
    xxhash64,
)

from tradeloom.catalog import job
from tradeloom.functions.periods import local_day, month_start, quarter_label
from tradeloom.functions.text import or_else, trim, upper_trim
from tradeloom.operators.shaping import filter_without_pushdown, union_by_name
from tradeloom.plans.distributors.sheets import SHEET_KEY, edition, sale_day, units
from tradeloom.plans.erp.quarter_report import DONE_STATUS
from tradeloom.plans.masters import UNKNOWN, with_product_attributes
from tradeloom.sources.inputs import read_input

# Maximum relative standard error of the approximate distinct outlet counts.
OUTLET_COUNT_RELATIVE_ERROR = 0.02


@job
def sell_in_vs_sell_through(spark: SparkSession, inputs: str) -> DataFrame:
    """Compare units delivered (sell-in) with units resold by distributors (sell-through), per product and month.

    The cumulative difference is the inventory built up in the channel.
    """
    return compute_trade_balance(
        *(
            read_input(spark, inputs, name)
            for name in ("erp_lines", "distributor_rows", "product_master")
        )
    )


@job
def approx_outlet_reach(spark: SparkSession, inputs: str) -> DataFrame:
    """Estimate how many distinct outlets bought each item, and any item, per quarter and overall."""
    return estimate_outlet_reach(read_input(spark, inputs, "distributor_rows"))


def compute_trade_balance(
    erp_lines: DataFrame, uploads: DataFrame, product_master: DataFrame
) -> DataFrame:
    """Compute monthly sell-in, sell-through and their cumulative difference per product.

    Both sources are pre-aggregated by raw item name and month before the product master join.
    """
    sell_in = erp_lines.filter(trim("order_status") == DONE_STATUS).select(
        "item_name",
        month_start(local_day("ordered_at")).alias("sales_month"),
        col("qty_delivered").alias("sell_in"),
    )
    sell_through = edition(uploads, "current").select(
        "item_name",
        month_start(sale_day()).alias("sales_month"),
        units().cast("double").alias("sell_through"),
    )
    sum_exprs = [
        or_else(F.sum(name), 0.0).alias(name) for name in ("sell_in", "sell_through")
    ]
    item_totals = (
        union_by_name(sell_in, sell_through)
        .groupBy("item_name", "sales_month")
        .agg(*sum_exprs)
    )
    dated_totals = filter_without_pushdown(item_totals, isnotnull("sales_month"))
    products = with_product_attributes(
        dated_totals, product_master, "product_name"
    ).fillna(UNKNOWN, ["product_name"])
    running_gap = F.sum(expr("sell_in - sell_through")).over(
        Window.partitionBy("product_name").orderBy("sales_month")
    )
    return (
        products.groupBy("product_name", "sales_month")
        .agg(*sum_exprs)
        .withColumn("running_gap", running_gap)
    )


def estimate_outlet_reach(uploads: DataFrame) -> DataFrame:
    """Compute approximate distinct outlet counts by item and quarter, including subtotals.

    An outlet is a customer name within one sheet. A null ``item_name`` represents all items.
    Each task aggregates its rows into fixed-size sketches, which are unaffected by duplicates or row order.
    """
    sales = edition(uploads, "current").select(
        *SHEET_KEY,
        upper_trim("item_name").alias("item_name"),
        upper_trim("customer_name").alias("customer_name"),
        quarter_label(sale_day()).alias("period_name"),
    )
    return (
        filter_without_pushdown(
            sales,
            expr("item_name != '' AND customer_name != '' AND period_name IS NOT NULL"),
        )
        .select(
            "item_name",
            "period_name",
            xxhash64(*SHEET_KEY, "customer_name").alias("outlet"),
        )
        .cube("item_name", "period_name")
        .agg(
            count("*").alias("row_count"),
            approx_count_distinct("outlet", OUTLET_COUNT_RELATIVE_ERROR).alias(
                "outlets"
            ),
        )
        .fillna("all", ["period_name"])
    )
