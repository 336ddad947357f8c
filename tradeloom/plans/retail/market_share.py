"""Brand market shares per chain, month and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    substring_index,
    upper,
    when,
)

from tradeloom.catalog import job
from tradeloom.execution import run_concurrently, materialize
from tradeloom.functions.dates import ISO_DATE, parse_date
from tradeloom.functions.delimited import cell_at, split_pipe_fields
from tradeloom.functions.names import folder_label, extract_name_part
from tradeloom.functions.numbers import AMOUNT_DECIMAL_TYPE, numeral
from tradeloom.functions.periods import month_label, month_start
from tradeloom.functions.text import (
    empty_to_null,
    first_match,
    map_codes,
    trim,
    upper_trim,
)
from tradeloom.operators.joins import anti_join, flag_matches
from tradeloom.operators.ordering import get_block_id
from tradeloom.operators.shaping import filter_without_pushdown, union_by_name
from tradeloom.sinks.guards import (
    check_key_coverage,
    describe_key_violations,
    evaluate_checks,
    check_uniqueness,
)
from tradeloom.sinks.listings import write_csv_report
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_input, find_unreadable_files
from tradeloom.sources.lines import (
    FILE_KEY,
    get_lines_after_header,
    extract_banners,
    filter_feed_lines,
    drop_empty_lines,
)

NAMED_FEED = "share_named"
BANNER_FEED = "share_banner"
HISTORY_FEED = "share_history"

# Field positions as (layout with metadata in the file name, layout with metadata in a banner).
FIELD_POSITIONS = {"brand": (2, 1), "plu": (4, 3), "market_share": (8, 4)}
NAMED_LAYOUT_WIDTH = 8
BANNER_LINES = 3

# Fractions sum to about 1 and percentages to about 100; a sum above this indicates percentages.
PERCENT_SCALE_THRESHOLD = 5
SHARE_DECIMALS = 6
CATEGORY_RENAMES = {"WOMEN PARFUME EDT & EXTRAIT": "WOMEN PARFUME & EDT"}

_MARKET_KEY = ("account", "share_month", "category")


@job
def market_share_extract(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Read market-share files, taking the month and category from the file name or a banner.

    Files missing that metadata or their header are listed in ``skipped_share_files``.
    """
    export_lines = read_input(spark, inputs, "export_lines")
    files = materialize(inspect_share_files(export_lines), "files")
    _write_skipped_files_listing(OutputFolder(spark, output), inputs, files)
    return parse_share_rows(export_lines, files)


@job
def market_share_merge(
    spark: SparkSession, inputs: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Normalize the incoming months' shares to fractions and merge them into the ``market_share`` table.

    History is read from that table, or from the history files on the first run. Only the incoming
    account-month partitions are overwritten. Nothing is published if a key is duplicated, a date is
    null or a month would be lost. The merged rows are returned either way, and unusable files are
    listed in ``skipped_share_files``.
    """
    export_lines = read_input(spark, inputs, "export_lines")
    month = month_label("share_month")
    partition_columns = {"chain": folder_label("account"), "month": month}
    table = Table(
        OutputFolder(spark, output),
        "market_share",
        sliced_by=partition_columns,
        part_by=get_block_id("line_id"),
    )
    files = materialize(inspect_share_files(export_lines), "files")
    extracted, _ = run_concurrently(
        spark,
        lambda: materialize(parse_share_rows(export_lines, files), "extracted"),
        lambda: _write_skipped_files_listing(table.folder, inputs, files),
    )
    is_first_run = not table.exists()
    history = (
        parse_historical_shares(export_lines)
        if is_first_run
        else table.read(extracted.schema)
    )
    merged = materialize(merge_shares(normalize_shares(extracted), history), "merged")
    if extracted.isEmpty():
        return merged

    changed_rows = merged if is_first_run else merged.filter("origin = 'fresh'")
    month_key = ["account", "month"]
    staged, *check_results = run_concurrently(
        spark,
        lambda: table.stage(changed_rows.drop("origin")),
        lambda: check_uniqueness(merged, [*_MARKET_KEY, "brand"]),
        lambda: describe_key_violations(
            merged.filter("share_month IS NULL").select("account", "line_id"),
            "has no date",
        ),
        lambda: check_key_coverage(
            merged.withColumn("month", month),
            history.withColumn("month", month),
            month_key,
        ),
    )
    if evaluate_checks(
        "market_share is not published",
        [violation for violations in check_results for violation in violations],
        strict,
    ):
        staged.publish_slices()
    return merged


def inspect_share_files(export_lines: DataFrame) -> DataFrame:
    """Return each file's month, category and last header line ID, or the ``reason`` to skip it."""
    file_name_pattern = r"_Actual_([A-Za-z]{3}-\d{4})_(?:MTD_)?(.+?)_BRANCH"
    is_header = upper_trim(substring_index("line_text", "|", 1)) == "NO"
    header_id = when(is_header, col("line_id"))
    header_width = when(is_header, size(split_pipe_fields("line_text")))
    named_files = (
        filter_feed_lines(export_lines, NAMED_FEED)
        .groupBy(*FILE_KEY)
        .agg(
            F.min(header_id).alias("header_id"),
            min_by(header_width, header_id).alias("width"),
        )
        .withColumn(
            "share_month",
            parse_date(extract_name_part("file_name", file_name_pattern), "MMM-yyyy"),
        )
        .withColumn("category", extract_name_part("file_name", file_name_pattern, 2))
    )
    banner_files = extract_banners(
        filter_feed_lines(export_lines, BANNER_FEED), BANNER_LINES
    ).withColumns(
        {
            "share_month": month_start(
                parse_date(
                    extract_name_part(get("banner", 0), "^month_id is (.*)"),
                    "dd MMMM yyyy",
                )
            ),
            "category": extract_name_part(get("banner", 1), "^cat_nm is(.*)"),
        }
    )
    reason = first_match(
        [
            (isnull("share_month"), "no readable month and category"),
            (isnull("header_id"), "no header line"),
            (
                col("width") < NAMED_LAYOUT_WIDTH,
                f"the header has under {NAMED_LAYOUT_WIDTH} fields",
            ),
        ]
    )
    return union_by_name(named_files, banner_files).select(
        *FILE_KEY,
        "header_id",
        "share_month",
        trim("category").alias("category"),
        reason.alias("reason"),
    )


def parse_share_rows(export_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse each data line with a non-empty brand into a row, without rescaling its values."""
    is_named_feed = col("feed") == NAMED_FEED
    field_columns = {
        name: cell_at(
            "fields", when(is_named_feed, named_position).otherwise(banner_position)
        )
        for name, (named_position, banner_position) in FIELD_POSITIONS.items()
    }
    data_lines = get_lines_after_header(
        filter_feed_lines(export_lines, NAMED_FEED, BANNER_FEED),
        files.filter("reason IS NULL"),
    )
    shares = data_lines.withColumn("fields", split_pipe_fields("line_text")).select(
        "line_id",
        *_MARKET_KEY,
        trim(field_columns["brand"]).alias("brand"),
        numeral(field_columns["market_share"]).alias("market_share"),
        numeral(field_columns["plu"]).alias("plu"),
    )
    return shares.filter("brand != ''")


def normalize_shares(shares: DataFrame) -> DataFrame:
    """Convert shares to six-decimal fractions, uppercase brands and categories, and apply category renames."""
    share = col("market_share").cast(AMOUNT_DECIMAL_TYPE)
    percent_markets = (
        shares.groupBy(*_MARKET_KEY)
        .agg(F.sum(share).alias("total"))
        .filter(col("total") > PERCENT_SCALE_THRESHOLD)
    )
    fraction = when(col("is_percent"), share / 100).otherwise(share)
    normalized_columns = {
        "market_share": bround(fraction, SHARE_DECIMALS).cast("double"),
        "brand": upper("brand"),
        "category": map_codes(upper("category"), CATEGORY_RENAMES),
    }
    flagged = flag_matches(
        shares, materialize(percent_markets, "markets"), _MARKET_KEY, "is_percent"
    )
    return flagged.withColumns(normalized_columns).drop("is_percent")


def parse_historical_shares(export_lines: DataFrame) -> DataFrame:
    """Parse the shares published before the ``market_share`` table existed."""
    lines = filter_feed_lines(export_lines, HISTORY_FEED)
    headers = materialize(
        lines.groupBy(*FILE_KEY).agg(F.min("line_id").alias("header_id")), "headers"
    )
    data_lines = get_lines_after_header(drop_empty_lines(lines), headers)
    month, category, brand, share, plu = (get("fields", index) for index in range(5))
    return data_lines.withColumn("fields", split_pipe_fields("line_text")).select(
        "line_id",
        "account",
        parse_date(month, ISO_DATE).alias("share_month"),
        empty_to_null(category).alias("category"),
        empty_to_null(brand).alias("brand"),
        numeral(share).alias("market_share"),
        numeral(plu).alias("plu"),
    )


def merge_shares(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Merge incoming shares into the history, replacing each incoming account-month across all categories."""
    incoming_months = incoming.select("account", "share_month").distinct()
    retained_history = anti_join(
        history,
        incoming_months,
        {"account": "account", "share_month": month_start("share_month")},
    )
    return union_by_name(
        incoming.withColumn("origin", lit("fresh")),
        retained_history.withColumn("origin", lit("history")),
    )


def _write_skipped_files_listing(
    folder: OutputFolder, inputs: str, files: DataFrame
) -> None:
    unreadable_files = filter_feed_lines(
        find_unreadable_files(folder.spark, inputs, "export_lines"),
        NAMED_FEED,
        BANNER_FEED,
    )
    skipped_files = filter_without_pushdown(files, isnotnull("reason")).select(
        *FILE_KEY, "reason"
    )
    write_csv_report(
        folder, "skipped_share_files", union_by_name(skipped_files, unreadable_files)
    )
