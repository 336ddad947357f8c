"""Assign order reports to periods and read them by period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    count,
    count_if,
    date_sub,
    isnotnull,
    last_day,
    lit,
    min_by,
    struct,
    trunc,
    when,
)

from tradeloom.catalog import job
from tradeloom.execution import materialize
from tradeloom.functions.periods import month_start, ten_day_start, ten_day_tag
from tradeloom.functions.text import or_else, trim
from tradeloom.operators.joins import anti_join, match
from tradeloom.operators.ordering import with_row_number
from tradeloom.operators.shaping import filter_without_pushdown
from tradeloom.parameters import (
    DEFAULT_AS_OF,
    month_abbreviation,
    parse_quarter,
    shift_month,
)
from tradeloom.plans.orders.cells import is_known_marketplace, is_shipped, order_day
from tradeloom.plans.orders.ingest import find_rejected_files, sale_day, parse_orders
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_input
from tradeloom.sources.schemas import LONG, build_schema

SCOPE_SCHEMA = build_schema(
    "row_id",
    "standard_name",
    "order_number",
    "order_date",
    "item_name",
    "ordered_quantity",
    row_id=LONG,
)


@job
def order_report_naming(spark: SparkSession, inputs: str) -> DataFrame:
    """Name each order report after the ten-day period of its first order, numbering duplicate names."""
    return build_standard_file_names(read_input(spark, inputs, "order_reports"))


@job
def file_main_month(spark: SparkSession, inputs: str) -> DataFrame:
    """Find each order report's dominant month and count the rows outside it."""
    return find_dominant_months(read_input(spark, inputs, "order_reports"))


@job
def quarter_scope_scan(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    quarter: str = "current",
    as_of: date = DEFAULT_AS_OF,
    refile: bool = True,
) -> DataFrame:
    """Read only the order reports for a quarter and the preceding ten-day period.

    The preceding period is included because its orders ship in the quarter. Reports are stored in
    ``filed_reports``, partitioned by standard name, and only matching partitions are read. If
    ``refile`` is false, an existing table is read without being rebuilt.
    """
    tags = [tag.lower() for tag in quarter_tags(parse_quarter(quarter, as_of))]
    reports_table = Table(
        OutputFolder(spark, output),
        "filed_reports",
        sliced_by={"name": "standard_name"},
        keeps_backups=False,
    )
    if refile or not reports_table.exists():
        reports = read_input(spark, inputs, "order_reports")
        standard_names = materialize(
            build_standard_file_names(reports)
            .filter("standard_name IS NOT NULL")
            .drop("first_order_on"),
            "names",
        )
        reports_table.stage(match(reports, standard_names, ["file_name"])).publish()
    return reports_table.read(
        SCOPE_SCHEMA,
        [name for name in reports_table.slices() if _is_in_scope(name.lower(), tags)],
    )


@job
def quarter_scope_shortfall(spark: SparkSession, inputs: str) -> DataFrame:
    """Report the shipped orders that a quarter-scoped scan would miss, per month and marketplace.

    These orders were either placed before the ten-day lookback period and shipped late, or are in a
    file with no standard name.
    """
    reports = read_input(spark, inputs, "order_reports")
    accepted_files = anti_join(
        get_first_order_dates(reports), find_rejected_files(reports), ["file_name"]
    )
    accepted_rows = match(
        reports.filter(is_known_marketplace()),
        materialize(accepted_files, "files"),
        ["file_name"],
    )
    return compute_scope_shortfall(
        parse_orders(
            accepted_rows,
            read_input(spark, inputs, "product_master"),
            also=["first_order_on"],
        )
    )


def get_first_order_dates(reports: DataFrame) -> DataFrame:
    """Return each file's first non-null order date as ``first_order_on``, or null if it cannot be parsed."""
    first_date = min_by("order_date", when(isnotnull("order_date"), col("row_id")))
    files = reports.groupBy("file_name").agg(first_date.alias("order_date"))
    return files.select("file_name", order_day().alias("first_order_on"))


def build_standard_file_names(reports: DataFrame) -> DataFrame:
    """Build a standard name for each file, e.g. ``Orders 26 09 Sep (2) - Order Report``.

    Duplicates after the first are suffixed ``_1``, ``_2``, ... in order of original file name.
    """
    base_name = concat(
        lit("Orders "), ten_day_tag("first_order_on"), lit(" - Order Report")
    )
    files = get_first_order_dates(reports).withColumn("name", base_name)
    return with_row_number(files, ["name"], ["file_name"], "place").selectExpr(
        "file_name",
        "first_order_on",
        "if(place = 1, name, concat(name, '_', place - 1)) AS standard_name",
    )


def find_dominant_months(reports: DataFrame) -> DataFrame:
    """Find the month with the most dated rows in each file, breaking ties by earliest month."""
    daily_counts = (
        reports.select("file_name", order_day().alias("day"))
        .groupBy("file_name", "day")
        .count()
    )
    monthly_counts = daily_counts.groupBy(
        "file_name", month_start("day").alias("month")
    ).agg(
        F.sum("count").alias("rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    has_date = isnotnull("month")
    row_count = col("rows")
    main_row_count = or_else(F.max(when(has_date, row_count)), 0)
    return monthly_counts.groupBy("file_name").agg(
        min_by("month", when(has_date, struct(-row_count, "month"))).alias(
            "main_month"
        ),
        main_row_count.alias("main_rows"),
        (or_else(F.sum(when(has_date, row_count)), 0) - main_row_count).alias(
            "other_rows"
        ),
        or_else(F.sum(when(~has_date, row_count)), 0).alias("undated_rows"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def compute_scope_shortfall(orders: DataFrame) -> DataFrame:
    quarter = trunc("sales_month", "quarter")
    scope_bounds = (
        ten_day_start(date_sub(quarter, 1)),
        last_day(add_months(quarter, 2)),
    )
    is_out_of_scope = or_else(~col("first_order_on").between(*scope_bounds), True)
    totals = (
        orders.filter(is_shipped())
        .withColumn("sales_month", month_start(sale_day()))
        .groupBy("sales_month", trim("marketplace").alias("marketplace"))
        .agg(
            count("*").alias("row_count"),
            F.sum("ordered_quantity").alias("quantity"),
            count_if(is_out_of_scope).alias("missed_rows"),
            F.sum(when(is_out_of_scope, col("ordered_quantity")).otherwise(0)).alias(
                "missed_quantity"
            ),
        )
    )
    return filter_without_pushdown(totals, isnotnull("sales_month"))


def quarter_tags(quarter_start: date) -> list[str]:
    """Return the file name tags for the quarter's three months and the preceding ten-day period."""

    def format_month_tag(day: date) -> str:
        return f"{day:%y %m} {month_abbreviation(day)}"

    return [
        *(format_month_tag(shift_month(quarter_start, offset)) for offset in range(3)),
        f"{format_month_tag(quarter_start - timedelta(days=1))} (3)",
    ]


def _is_in_scope(name: str, tags: list[str]) -> bool:
    return "report" in name and "$" not in name and any(tag in name for tag in tags)
