"""Online sales metrics: totals by reporting period and location, and delivery lead times."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    dayofmonth,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    to_date,
    when,
)

from tradeloom.catalog import job
from tradeloom.functions.dates import hours_between
from tradeloom.functions.numbers import truncated
from tradeloom.functions.periods import month_start, ten_day_end
from tradeloom.functions.text import or_else
from tradeloom.operators.joins import lookup
from tradeloom.operators.shaping import (
    create_parameter_df,
    filter_without_pushdown,
    union_by_name,
)
from tradeloom.parameters import (
    DATA_LAG_DAYS,
    DEFAULT_AS_OF,
    shift_month,
    shift_quarter,
)
from tradeloom.plans.masters import UNKNOWN
from tradeloom.plans.orders.cells import (
    is_shipped,
    normalize_marketplace,
    order_day,
    report_time,
)
from tradeloom.plans.orders.geography import parse_order_locations, with_standard_city
from tradeloom.plans.orders.ingest import build_orders_from_inputs
from tradeloom.sources.inputs import read_input

TRAILING_DAYS = 45

LEAD_TIME_PERCENTILES = (50, 90, 99)
# Accuracy for percentile_approx: the relative rank error within a group is at most 1 / accuracy.
LEAD_TIME_ACCURACY = 2000


@job
def reporting_period_totals(
    spark: SparkSession,
    inputs: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    since: date | None = None,
) -> DataFrame:
    """Aggregate online orders over the overlapping reporting periods for an as-of date.

    Periods are truncated at the last day with complete data. Ten-day periods and quarters are listed
    from ``since``, which defaults to the start of that day's year.
    """
    cutoff_date = as_of - timedelta(days=DATA_LAG_DAYS)
    periods = build_reporting_periods(
        spark, since or cutoff_date.replace(month=1, day=1), cutoff_date
    )
    return period_totals(read_input(spark, inputs, "order_reports"), periods)


@job
def online_sales_by_geography(spark: SparkSession, inputs: str) -> DataFrame:
    """Aggregate shipped online sales by month, standard city and brand."""
    locations = parse_order_locations(read_input(spark, inputs, "export_lines"))
    geography = with_standard_city(
        locations, read_input(spark, inputs, "master_sheets")
    )
    return aggregate_sales_by_location(
        build_orders_from_inputs(spark, inputs), geography
    )


@job
def approx_delivery_lead_times(spark: SparkSession, inputs: str) -> DataFrame:
    """Estimate p50, p90 and p99 order-to-delivery lead times in hours, per marketplace and month."""
    return compute_lead_times(read_input(spark, inputs, "order_reports"))


def build_reporting_periods(
    spark: SparkSession, since: date, cutoff_date: date
) -> DataFrame:
    """Build the periods starting by ``cutoff_date``. Those ending later are truncated and flagged ``is_partial``."""
    days = spark.range((cutoff_date - since).days + 1, numPartitions=1).select(
        date_add(lit(since), col("id").cast("int")).alias("period_start")
    )
    ten_day_periods = days.filter(
        dayofmonth("period_start").isin(1, 11, 21)
    ).withColumns(
        {"period_kind": lit("ten_day"), "full_end": ten_day_end("period_start")}
    )
    longer_periods = [
        {
            "period_kind": kind,
            "period_start": start,
            "full_end": next_start - timedelta(days=1),
        }
        for kind, start, next_start in _iter_longer_periods(since, cutoff_date)
    ]
    return union_by_name(
        ten_day_periods, create_parameter_df(spark, longer_periods)
    ).select(
        "period_kind",
        "period_start",
        least("full_end", lit(cutoff_date)).alias("period_end"),
        (col("full_end") > cutoff_date).alias("is_partial"),
    )


def _iter_longer_periods(
    since: date, cutoff_date: date
) -> Iterator[tuple[str, date, date]]:
    """Yield each period's kind, start date and exclusive end date."""
    quarter = shift_quarter(since - timedelta(days=1), 1)
    while quarter <= cutoff_date:
        yield "quarter", quarter, shift_quarter(quarter, 1)
        quarter = shift_quarter(quarter, 1)
    yield "month_to_date", shift_month(cutoff_date), shift_month(cutoff_date, 1)
    yield "previous_month", shift_month(cutoff_date, -1), shift_month(cutoff_date)
    yield "trailing", cutoff_date - timedelta(
        days=TRAILING_DAYS - 1
    ), cutoff_date + timedelta(days=1)


def period_totals(reports: DataFrame, periods: DataFrame) -> DataFrame:
    """Pre-aggregate orders by day, then roll them up to periods with an equi-join on the day."""
    daily_totals = reports.groupBy(order_day().alias("day")).agg(
        count("*").alias("row_count"),
        F.sum(truncated("ordered_quantity")).alias("quantity"),
    )
    period_days = periods.withColumn(
        "day", explode(sequence("period_start", "period_end"))
    )
    sums = (or_else(F.sum(name), 0).alias(name) for name in ("row_count", "quantity"))
    return (
        period_days.join(daily_totals, "day", "left")
        .groupBy(*periods.columns)
        .agg(*sums)
    )


def aggregate_sales_by_location(orders: DataFrame, geography: DataFrame) -> DataFrame:
    """Aggregate shipped sales by month, location and brand.

    An order with several locations is counted once, under the first by province and city name.
    Pre-aggregating lines per order avoids join skew on order number and reduces the distinct
    order count to a sum.
    """
    order_locations = (
        geography.filter(col("standard_city") != UNKNOWN)
        .groupBy("order_number")
        .agg(F.min(struct("standard_province", "standard_city")).alias("place"))
        .select("order_number", "place.*")
    )
    brand = or_else("brand", UNKNOWN)
    order_totals = (
        orders.filter(is_shipped())
        .groupBy(
            "order_number",
            month_start(to_date("sent_on")).alias("sales_month"),
            brand.alias("brand"),
        )
        .agg(
            count("*").alias("row_count"),
            lit(1).alias("order_count"),
            F.sum("ordered_quantity").alias("quantity"),
            F.sum(expr("ordered_quantity * unit_price")).alias("revenue"),
        )
    )
    return (
        lookup(
            filter_without_pushdown(order_totals, isnotnull("sales_month")),
            order_locations,
            ["order_number"],
        )
        .fillna(UNKNOWN, ["standard_province", "standard_city"])
        .groupBy("sales_month", "standard_province", "standard_city", "brand")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "order_count", "quantity", "revenue")
            )
        )
    )


def compute_lead_times(reports: DataFrame) -> DataFrame:
    """Compute approximate lead time percentiles per marketplace and order month.

    Uses mergeable sketches to avoid sorting each group. Negative lead times are clamped to 0 hours.
    """
    lead_times = reports.select(
        normalize_marketplace().alias("marketplace"),
        report_time("order_date").alias("ordered"),
        report_time("delivery_date").alias("delivered"),
    ).select(
        "marketplace",
        month_start(to_date("ordered")).alias("order_month"),
        hours_between("ordered", "delivered").alias("hours"),
    )
    hours = when(col("hours") < 0, 0.0).otherwise(col("hours"))
    quantiles = percentile_approx(
        hours,
        [percentile / 100 for percentile in LEAD_TIME_PERCENTILES],
        LEAD_TIME_ACCURACY,
    )
    percentile_columns = (
        quantiles[index].alias(f"p{percentile}_hours")
        for index, percentile in enumerate(LEAD_TIME_PERCENTILES)
    )
    stats = lead_times.groupBy("marketplace", "order_month").agg(
        count("hours").alias("row_count"), *percentile_columns
    )
    return stats.filter("row_count > 0")
