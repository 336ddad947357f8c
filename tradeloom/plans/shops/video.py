"""Video marketplace exports: one file per shop and order date, refetched as its orders change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, struct

from tradeloom.catalog import job
from tradeloom.functions.dates import (
    DAY_FIRST_DATE_OR_TIME,
    ISO_DATE,
    parse_date,
    parse_time,
)
from tradeloom.functions.names import extract_name_part
from tradeloom.functions.numbers import truncated
from tradeloom.functions.periods import month_label
from tradeloom.functions.text import first_match, trim
from tradeloom.operators.choosing import keep_latest_version
from tradeloom.plans.shops.exports import SHOP_FILE_KEY, SHOP_ORDER_KEY
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_input

_STRING_COLUMNS = ("order_status", "sku", "product_name", "city", "province")
_NUMERIC_COLUMNS = ("quantity", "returned_quantity", "unit_price", "discount_value")
_ORDER_STAGES = ("created", "shipped", "delivered", "cancelled")


@job
def video_order_lines(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Build the typed table ``video_order_lines`` from the latest fetch containing each order.

    Orders missing from a truncated fetch are therefore retained, and orders in several files are deduplicated.
    Ties on fetch time are broken by the greatest file name, which selects the original over its
    ``(1)`` copy. Buyer notes and lines without an order number are dropped.
    """
    table = Table(
        OutputFolder(spark, output),
        "video_order_lines",
        sliced_by={"month": month_label("created_at")},
    )
    return table.replace(
        get_current_order_lines(read_input(spark, inputs, "video_orders"))
    )


@job
def video_export_check(spark: SparkSession, inputs: str) -> DataFrame:
    """Validate the latest fetch of each daily video export to identify dates that need refetching.

    The verdict is ``unnamed`` if the file name is not a date, ``wrong_day`` if most of its dated
    rows belong to other dates, ``shrunk`` if an earlier fetch had more rows, and otherwise ``ok``.
    """
    return classify_exports(read_input(spark, inputs, "video_orders"))


def get_current_order_lines(raw_df: DataFrame) -> DataFrame:
    lines_df = (
        raw_df.drop("buyer_note")
        .withColumn("order_number", trim("order_number"))
        .filter("order_number != ''")
    )
    typed_df = keep_latest_version(
        lines_df, SHOP_ORDER_KEY, ["fetched_at", "file_name"]
    ).select(
        *("row_id", *SHOP_ORDER_KEY, "fetched_at"),
        *(trim(name).alias(name) for name in _STRING_COLUMNS),
        *(truncated(trim(name)).alias(name) for name in _NUMERIC_COLUMNS),
        *(
            parse_time(trim(f"{stage}_time"), DAY_FIRST_DATE_OR_TIME).alias(
                f"{stage}_at"
            )
            for stage in _ORDER_STAGES
        ),
    )
    return typed_df.withColumn("net_quantity", expr("quantity - returned_quantity"))


def classify_exports(raw_df: DataFrame) -> DataFrame:
    created_date = parse_date(trim("created_time"), DAY_FIRST_DATE_OR_TIME).alias("day")
    daily_counts_df = raw_df.groupBy(*SHOP_FILE_KEY, "fetched_at", created_date).count()
    daily_counts_df = daily_counts_df.withColumn(
        "order_day",
        parse_date(extract_name_part("file_name", r"^(.*)\.csv\z"), ISO_DATE),
    )

    def count_rows_where(condition: str) -> Column:
        return expr(f"sum(if({condition}, count, 0))")

    fetches_df = daily_counts_df.groupBy(*SHOP_FILE_KEY, "order_day", "fetched_at").agg(
        F.sum("count").alias("row_count"),
        count_rows_where("day = order_day").alias("own_day_rows"),
        count_rows_where("day != order_day").alias("other_day_rows"),
    )
    latest_fetch = F.max(
        struct("fetched_at", "row_count", "own_day_rows", "other_day_rows")
    ).alias("last")
    files_df = fetches_df.groupBy(*SHOP_FILE_KEY, "order_day").agg(
        latest_fetch, F.max("row_count").alias("most_rows")
    )
    verdict = first_match(
        [
            (isnull("order_day"), "unnamed"),
            (expr("other_day_rows > own_day_rows"), "wrong_day"),
            (expr("row_count < most_rows"), "shrunk"),
        ],
        "ok",
    )
    return files_df.select(
        *SHOP_FILE_KEY, "order_day", "last.*", "most_rows"
    ).withColumn("verdict", verdict)
