"""Build the shop order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tradeloom.catalog import job
from tradeloom.execution import run_concurrently, materialize
from tradeloom.functions.names import sync_conflict_original_name, is_lock_file
from tradeloom.functions.periods import month_label
from tradeloom.functions.text import first_match, is_none_of
from tradeloom.operators.choosing import keep_latest_version
from tradeloom.operators.compare import compute_fingerprints
from tradeloom.operators.joins import anti_join, flag_matches, semi_join
from tradeloom.plans.shops.exports import (
    EXPORT_VERSION_COLUMNS,
    SHOP_FILE_KEY,
    SHOP_ORDER_KEY,
    filter_order_lines,
    typed_cell,
)
from tradeloom.sinks.guards import evaluate_checks
from tradeloom.sinks.listings import write_csv_report
from tradeloom.sinks.merges import merge_batch, upsert_by_key
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_input, find_unreadable_files
from tradeloom.sources.schemas import SHOP_ORDER_COLUMNS

MAX_UNREADABLE_FILES = 5

VIDEO_SHOP_COLUMNS = (
    "order_number",
    "order_status",
    "created_at",
    "paid_at",
    "completed_at",
    "sku",
    "product_name",
    "ordered_qty",
    "returned_qty",
    "deal_price_amt",
    "discount_amt",
    "buyer_paid_amt",
    "city",
    "province",
)


@job
def shop_orders_build(
    spark: SparkSession, inputs: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Clean the marketplace shops' wide order exports into the typed table ``shop_orders``.

    Reads the landing table, falling back to the raw files, each parsed using its own header.
    Lock files and sync-conflict copies are skipped to avoid double counting and listed in ``skipped_shop_files``.
    If more than ``MAX_UNREADABLE_FILES`` files are unreadable, the published table is left unchanged.
    """
    folder = OutputFolder(spark, output)
    exports_df = read_input(spark, inputs, "shop_orders", lenient=True)
    skipped_files_df = materialize(find_skipped_files(exports_df), "skipped")
    unreadable_files_df = find_unreadable_files(spark, inputs, "shop_orders")
    draft, unreadable_count, _ = run_concurrently(
        spark,
        lambda: Table(folder, "shop_orders").stage(
            parse_shop_orders(exports_df, skipped_files_df)
        ),
        unreadable_files_df.count,
        lambda: write_csv_report(
            folder,
            "skipped_shop_files",
            skipped_files_df.unionByName(unreadable_files_df),
        ),
    )
    problems = (
        [f"{unreadable_count} files are unreadable"]
        if unreadable_count > MAX_UNREADABLE_FILES
        else []
    )
    if evaluate_checks("shop_orders is not published", problems, strict):
        draft.publish()
    return draft.read()


@job
def video_shop_orders_build(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Deduplicate repeatedly fetched order exports and upsert them into one order table.

    Each order appears once in ``video_shop_orders``, with the lines from its latest export. A run
    rewrites only the month partitions that contain or receive a changed order, regardless of its age.
    """
    table = Table(
        OutputFolder(spark, output),
        "video_shop_orders",
        sliced_by={"month": month_label("created_at")},
    )
    exports_df = read_input(spark, inputs, "shop_orders")
    lines_df = anti_join(
        filter_order_lines(exports_df),
        materialize(find_skipped_files(exports_df), "skipped"),
        SHOP_FILE_KEY,
    )
    orders_df = materialize(get_latest_orders(lines_df), "orders")
    version_key = [*SHOP_ORDER_KEY, *EXPORT_VERSION_COLUMNS]
    source_hashes_df, target_hashes_df = (
        compute_fingerprints(df, version_key, VIDEO_SHOP_COLUMNS)
        for df in (orders_df, table.read(orders_df.schema))
    )
    changed_df = semi_join(
        orders_df,
        anti_join(source_hashes_df, target_hashes_df, source_hashes_df.columns),
        SHOP_ORDER_KEY,
    )

    def upsert_latest(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return keep_latest_version(
            upsert_by_key(version_key)(existing_df, batch_df),
            SHOP_ORDER_KEY,
            EXPORT_VERSION_COLUMNS,
        )

    merge_batch(table, changed_df, upsert_latest, moving_keys=SHOP_ORDER_KEY)
    return table.read(orders_df.schema)


def find_skipped_files(exports_df: DataFrame) -> DataFrame:
    """Return the files to exclude from the load, each with a ``reason``."""
    files_df = exports_df.select(*SHOP_FILE_KEY).distinct()
    flagged_df = flag_matches(
        files_df,
        files_df,
        {"shop": "shop", "file_name": sync_conflict_original_name("file_name")},
        "is_copy",
    )
    reason = first_match(
        [
            (is_lock_file("file_name"), "lock file"),
            (~col("file_name").endswith(".csv"), "not a CSV file"),
            (col("is_copy"), "conflict copy"),
        ]
    )
    return flagged_df.select(*SHOP_FILE_KEY, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def parse_shop_orders(exports_df: DataFrame, skipped_files_df: DataFrame) -> DataFrame:
    """Parse export rows, excluding skipped files and repeated headers. Re-exported orders are not deduplicated."""
    valid_df = anti_join(
        exports_df.filter(is_none_of("order_number", ["order_number"])),
        skipped_files_df,
        SHOP_FILE_KEY,
    )
    return valid_df.select("row_id", "shop", *map(typed_cell, SHOP_ORDER_COLUMNS))


def get_latest_orders(lines_df: DataFrame) -> DataFrame:
    """Return the typed lines from each order's latest export, excluding buyer PII."""
    latest_df = keep_latest_version(lines_df, SHOP_ORDER_KEY, EXPORT_VERSION_COLUMNS)
    typed_df = latest_df.select(
        "row_id", "shop", *EXPORT_VERSION_COLUMNS, *map(typed_cell, VIDEO_SHOP_COLUMNS)
    )
    return typed_df.withColumn("net_qty", expr("ordered_qty - returned_qty"))
