"""Daily sell-out, delivered as overlapping 14-day window files and, after month end, as a full-month file."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    dayofmonth,
    expr,
    format_string,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from tradeloom.catalog import job
from tradeloom.execution import run_concurrently, materialize
from tradeloom.formats import TEXT
from tradeloom.functions.dates import COMPACT_DATE, ISO_DATE, parse_date
from tradeloom.functions.names import folder_label
from tradeloom.functions.periods import month_label, month_start
from tradeloom.operators.compare import compute_fingerprints
from tradeloom.operators.joins import anti_join, semi_join, match
from tradeloom.operators.shaping import filter_without_pushdown, union_by_name
from tradeloom.sinks.guards import MAX_EXAMPLES_IN_MESSAGE
from tradeloom.sinks.listings import write_csv_report
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_input
from tradeloom.sources.lines import filter_feed_lines

log = logging.getLogger(__name__)

HEADER = "DATE|BRANCH|CATEGORY|BRAND|PRODUCT|VALUE|QTY"
WINDOW_DAYS = 14
MAX_MISSING_DAY_EXAMPLES = 5

_FILE_KEY = ("account", "file_name")
_MONTH_KEY = ("account", "sale_month")


@job
def month_to_date_merge(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Merge window and full-month files, taking each date's lines from a single preferred file.

    ``daily_sell_out`` has one text partition per account and month, sorted by date with a single header.
    Only months whose lines changed are rewritten. ``daily_sell_out_warnings`` lists the full-month
    files rejected as incomplete and the dates still missing from open months.
    """
    folder = OutputFolder(spark, output)
    lines = filter_feed_lines(read_input(spark, inputs, "export_lines"), "daily")
    file_dates = materialize(extract_file_sale_dates(lines), "days")
    sources = materialize(select_preferred_sources(file_dates), "sources")
    merged = filter_lines_by_source(lines, sources)
    run_concurrently(
        spark,
        lambda: _publish_changed_months(folder, merged),
        lambda: publish_warnings(folder, build_coverage_warnings(file_dates, sources)),
    )
    return merged


@job
def full_month_check(spark: SparkSession, inputs: str) -> DataFrame:
    """Check that every full-month and 14-day file covers exactly its expected dates."""
    return check_file_coverage(
        extract_file_sale_dates(
            filter_feed_lines(read_input(spark, inputs, "export_lines"), "daily")
        )
    )


def parse_line_date() -> Column:
    return parse_date(substring("line_text", 1, len(ISO_DATE)), ISO_DATE)


def window_end() -> Column:
    """Parse the end date from a window file's name. Return null for any other file."""
    return _parse_date_after_prefix("DAILY_SELLING_OUT_", COMPACT_DATE)


def extract_file_sale_dates(lines: DataFrame) -> DataFrame:
    """Return one row per window or full-month file and ``sale_date``, plus rows with a null date.

    Each row has the file's ``kind``, its expected ``first_day`` and ``last_day``, and its ``header_id``.
    The first line is always treated as a header. Downstream steps use this small per-file summary
    instead of the raw lines.
    """
    month = _parse_date_after_prefix("DAILY_SELLING_OUT_FULL_MONTH_", "yyyyMM")
    file_dates = (
        lines.groupBy(*_FILE_KEY, parse_line_date().alias("sale_date"))
        .agg(F.min("line_id").alias("first_id"), F.max("line_id").alias("last_id"))
        .withColumns(
            {
                "header_id": F.min("first_id").over(Window.partitionBy(*_FILE_KEY)),
                "month": month,
                "end": window_end(),
            }
        )
    )
    dates_with_metadata = file_dates.selectExpr(
        *_FILE_KEY,
        "header_id",
        "if(last_id > header_id, sale_date, NULL) AS sale_date",
        "if(month IS NULL, 'window', 'month') AS kind",
        f"coalesce(month, date_sub(end, {WINDOW_DAYS - 1})) AS first_day",
        "coalesce(last_day(month), end) AS last_day",
    )
    return filter_without_pushdown(dates_with_metadata, isnotnull("last_day"))


def check_file_coverage(file_dates: DataFrame) -> DataFrame:
    """Check for missing or out-of-range dates: ``warn`` for a window file, ``reject`` for a full-month file."""
    is_expected = expr("sale_date BETWEEN first_day AND last_day")
    files = file_dates.groupBy(*_FILE_KEY, "kind", "first_day", "last_day").agg(
        collect_set(when(is_expected, col("sale_date"))).alias("held"),
        count_if(~is_expected).cast("int").alias("foreign_days"),
    )
    missing_dates = sort_array(array_except(sequence("first_day", "last_day"), "held"))
    return files.withColumn("missing", missing_dates).select(
        *_FILE_KEY,
        "kind",
        expr("datediff(last_day, first_day) + 1 AS expected_days"),
        size("missing").alias("missing_days"),
        "foreign_days",
        _format_date_list(F.slice("missing", 1, MAX_MISSING_DAY_EXAMPLES)).alias(
            "missing_examples"
        ),
        when(expr("size(missing) + foreign_days = 0"), "ok")
        .when(col("kind") == "month", "reject")
        .otherwise("warn")
        .alias("verdict"),
    )


def select_preferred_sources(file_dates: DataFrame) -> DataFrame:
    """Select one source file per account and date, and flag whether the month is ``closed``.

    A full-month file covering exactly its month's dates closes that month; ties go to the first file by
    name. Otherwise the window with the latest end date takes precedence, as it corrects earlier ones.
    """
    file_window = Window.partitionBy(*_FILE_KEY)
    is_complete = (
        (F.min("sale_date").over(file_window) == col("first_day"))
        & (F.max("sale_date").over(file_window) == col("last_day"))
        & (count("*").over(file_window) == dayofmonth("last_day"))
    )
    source = struct("last_day", "file_name", "header_id")
    is_window = col("kind") == "window"
    return (
        file_dates.filter("sale_date IS NOT NULL")
        .withColumn("closes", ~is_window & is_complete)
        .groupBy("account", "sale_date")
        .agg(
            coalesce(
                F.min(when(col("closes"), source)), F.max(when(is_window, source))
            ).alias("source"),
            bool_or("closes").alias("closed"),
        )
        .filter("source IS NOT NULL")
        .select(
            "account", "sale_date", "source.file_name", "source.header_id", "closed"
        )
    )


def filter_lines_by_source(lines: DataFrame, sources: DataFrame) -> DataFrame:
    dated_lines = filter_without_pushdown(
        lines.withColumn("sale_date", parse_line_date()), isnotnull("sale_date")
    )
    selected_lines = match(dated_lines, sources, [*_FILE_KEY, "sale_date"]).filter(
        "line_id > header_id"
    )
    return selected_lines.select(
        "line_id", "account", "sale_date", "file_name", "closed", "line_text"
    )


def build_coverage_warnings(file_dates: DataFrame, sources: DataFrame) -> DataFrame:
    incomplete_files = (
        check_file_coverage(file_dates)
        .filter("verdict = 'reject'")
        .select(
            "account",
            col("file_name").alias("subject"),
            format_string(
                "left out: %d day(s) missing, %d foreign",
                "missing_days",
                "foreign_days",
            ).alias("warning"),
        )
    )
    missing_dates = array_except(
        sequence(month_start(F.min("sale_date")), F.max("sale_date")),
        collect_set("sale_date"),
    )
    open_months = sources.filter("NOT closed").groupBy(
        "account", month_label("sale_date").alias("subject")
    )
    gaps = open_months.agg(_format_date_list(missing_dates).alias("days")).filter(
        "days != ''"
    )
    return union_by_name(
        incomplete_files,
        gaps.select(
            "account",
            "subject",
            concat(lit("published without "), "days").alias("warning"),
        ),
    )


def _publish_changed_months(folder: OutputFolder, merged: DataFrame) -> None:
    partition_columns = {"chain": folder_label("account"), "month": "sale_month"}
    sort_columns = ["sale_date", "line_id"]
    table = Table(
        folder,
        "daily_sell_out",
        TEXT,
        sliced_by=partition_columns,
        sorted_by=sort_columns,
        keeps_backups=False,
    )
    fingerprint_table = Table(folder, "daily_sell_out_months", keeps_backups=False)
    lines = merged.withColumn("sale_month", month_label("sale_date"))
    fingerprints = materialize(
        compute_fingerprints(lines, _MONTH_KEY, ["line_text"]), "months"
    )
    published_fingerprints = fingerprint_table.read(fingerprints.schema)

    changed_months = anti_join(
        fingerprints, published_fingerprints, fingerprints.columns
    )
    # The header has a null date, so it sorts first.
    headers = changed_months.select(*_MONTH_KEY, lit(HEADER).alias("line_text"))
    table.replace_slices(
        union_by_name(semi_join(lines, changed_months, _MONTH_KEY), headers)
    )
    fingerprint_table.stage(
        union_by_name(
            fingerprints, anti_join(published_fingerprints, fingerprints, _MONTH_KEY)
        )
    ).publish()


def publish_warnings(folder: OutputFolder, warnings: DataFrame) -> None:
    warnings = materialize(warnings, "warnings")
    write_csv_report(folder, "daily_sell_out_warnings", warnings)
    for warning in warnings.take(MAX_EXAMPLES_IN_MESSAGE):
        log.warning("%s, %s: %s", *warning)


def _parse_date_after_prefix(prefix: str, date_format: str) -> Column:
    digits = substring("file_name", len(prefix) + 1, len(date_format))
    return when(
        col("file_name").rlike(rf"^{prefix}\d{{{len(date_format)}}}_"),
        parse_date(digits, date_format),
    )


def _format_date_list(dates: Column) -> Column:
    return array_join(dates.cast("array<string>"), ",")
