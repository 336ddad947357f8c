"""Completeness checks for shop exports and reconciliation against warehouse reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tradeloom.catalog import job
from tradeloom.functions.dates import COMPACT_DATE, parse_date
from tradeloom.functions.names import is_lock_file, extract_name_part
from tradeloom.functions.numbers import dotted_thousands, truncated
from tradeloom.functions.periods import find_date_gaps, split_date_range
from tradeloom.functions.text import substring_after, first_match, trim
from tradeloom.operators.joins import lookup
from tradeloom.parameters import DEFAULT_AS_OF
from tradeloom.plans.shops.exports import (
    SHOP_FILE_KEY,
    SHOP_ORDER_KEY,
    filter_order_lines,
    typed_cell,
)
from tradeloom.sources.inputs import read_input

# The longest date range a shop's portal allows in a single export.
MAX_REQUEST_DAYS = 5

# Export file name prefix, capturing the first and last date covered.
EXPORT_NAME_PATTERN = r"^Order\.all\.(\d{8})_(\d{8})"

# Warehouse-side names of the marketplaces whose shops provide their own exports.
SHOP_MARKETPLACES = ("MPL_KedaiMall", "MPL_KedaiStar")


@job
def day_coverage_gaps(
    spark: SparkSession,
    inputs: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    since: date | None = None,
) -> DataFrame:
    """Find date gaps in each shop's exported orders and split them into re-export requests.

    Expects every day from ``since`` through the day before ``as_of``. ``since`` defaults to the start of that day's year.
    """
    end_date = as_of - timedelta(days=1)
    return build_export_requests(
        read_input(spark, inputs, "shop_orders"),
        since or end_date.replace(month=1, day=1),
        end_date,
    )


@job
def shop_vs_warehouse_orders(spark: SparkSession, inputs: str) -> DataFrame:
    """Reconcile each order's units between the latest shop export and the latest warehouse report."""
    return reconcile_orders(
        read_input(spark, inputs, "shop_orders"),
        read_input(spark, inputs, "order_reports"),
    )


@job
def superseded_shop_exports(spark: SparkSession, inputs: str) -> DataFrame:
    """Find month-to-date exports superseded by one covering a longer period. Nothing is deleted.

    These exports get a new file name every day, so old files accumulate and their orders are double
    counted. A file is ``superseded`` if its shop has another with the same start date and a later end
    date, ``unnamed`` if its name contains no date range, and otherwise ``current``.
    """
    return classify_exports(read_input(spark, inputs, "shop_orders"))


def classify_exports(exports_df: DataFrame) -> DataFrame:
    start, end = (
        parse_date(
            extract_name_part("file_name", EXPORT_NAME_PATTERN, group), COMPACT_DATE
        )
        for group in (1, 2)
    )
    files_df = (
        exports_df.filter(~is_lock_file("file_name"))
        .groupBy(*SHOP_FILE_KEY)
        .agg(count("*").alias("row_count"))
        .withColumns({"period_start": start, "period_end": end})
    )
    latest_end_df = files_df.groupBy("shop", "period_start").agg(
        F.max("period_end").alias("latest_end")
    )
    verdict = first_match(
        [
            (expr("period_end < latest_end"), "superseded"),
            (expr("period_end = latest_end"), "current"),
        ],
        "unnamed",
    )
    return lookup(files_df, latest_end_df, ["shop", "period_start"]).select(
        *files_df.columns, verdict.alias("verdict")
    )


def build_export_requests(
    exports_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build requests for missing dates. Each shop's ``collect_set`` is bounded by the date range, not its row count."""
    order_dates_df = exports_df.select(
        "shop", when(~is_lock_file("file_name"), typed_cell("created_at")).alias("day")
    )
    coverage_df = order_dates_df.groupBy("shop").agg(
        collect_set(when(col("day").between(start_date, end_date), col("day"))).alias(
            "days"
        )
    )
    gaps_df = coverage_df.select(
        "shop",
        inline(find_date_gaps("days", lit(start_date), lit(end_date))).alias(
            "gap_start", "gap_end"
        ),
    )
    request_ranges = split_date_range(
        col("gap_start"), col("gap_end"), MAX_REQUEST_DAYS
    )
    return gaps_df.select(
        "*", inline(request_ranges).alias("request_start", "request_end")
    ).selectExpr(
        "shop",
        "request_start",
        "request_end",
        "datediff(request_end, request_start) + 1 AS request_days",
        "gap_start",
        "gap_end",
    )


def reconcile_orders(exports_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    marketplace = trim("marketplace")
    warehouse_lines_df = reports_df.filter(
        marketplace.isin(*SHOP_MARKETPLACES) & (col("order_number") != "order_number")
    )
    warehouse_lines_df = warehouse_lines_df.withColumn(
        "shop", substring_after(marketplace, "_")
    )
    shop_units_df = _get_latest_order_units(
        filter_order_lines(exports_df),
        "exported_ts",
        dotted_thousands("ordered_qty"),
        "shop_units",
    )
    warehouse_units_df = _get_latest_order_units(
        warehouse_lines_df,
        "landed_at",
        truncated("ordered_quantity"),
        "warehouse_units",
    )
    verdict = first_match(
        [
            (isnull("warehouse_units"), "shop_only"),
            (isnull("shop_units"), "warehouse_only"),
            (expr("shop_units = warehouse_units"), "match"),
        ],
        "diff",
    )
    return shop_units_df.join(
        warehouse_units_df, list(SHOP_ORDER_KEY), "full"
    ).withColumn("verdict", verdict)


def _get_latest_order_units(
    lines_df: DataFrame, timestamp_column: str, units: Column, output_column: str
) -> DataFrame:
    per_file_df = lines_df.groupBy(*SHOP_ORDER_KEY, "file_name").agg(
        F.max(timestamp_column).alias("arrival"), F.sum(units).alias("units")
    )
    return per_file_df.groupBy(*SHOP_ORDER_KEY).agg(
        max_by("units", struct("arrival", "file_name")).alias(output_column)
    )
