"""Daily sell-out pipeline: from raw branch and window exports, through monthly files, to one combined table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tradeloom.catalog import job
from tradeloom.execution import run_concurrently, materialize
from tradeloom.formats import TEXT
from tradeloom.functions.delimited import csv_record
from tradeloom.functions.links import percent_decode
from tradeloom.functions.names import folder_label, extract_name_part
from tradeloom.functions.numbers import AMOUNT_DECIMAL_TYPE, plain_decimal
from tradeloom.functions.periods import month_label, month_start
from tradeloom.operators.joins import match
from tradeloom.operators.shaping import filter_without_pushdown, union_by_name
from tradeloom.plans.retail import branches, daily_windows, sell_out
from tradeloom.sinks.guards import describe_key_violations, evaluate_checks
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_input
from tradeloom.sources.lines import filter_feed_lines
from tradeloom.sources.payloads import read_files
from tradeloom.sources.schemas import build_schema

_MONTHLY_FILE_KEY = ("feed", "account", "month")


@job
def daily_sell_out_run(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    dry_run: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Publish the chains' monthly sell-out files, combine all published files, and return control totals.

    ``monthly_sell_out`` has one text partition per feed, account and month. ``combined_sell_out`` is built
    only from those files, and is not published if an account would lose a month. Failed file pairs and
    incomplete full-month files are reported and logged. A ``dry_run`` writes to a scratch folder instead.
    """
    production_folder = OutputFolder(spark, output)
    folder = OutputFolder(spark) if dry_run else production_folder
    export_lines = read_input(spark, inputs, "export_lines")
    lines = union_by_name(
        *run_concurrently(
            spark,
            lambda: _build_branch_lines(folder, export_lines),
            lambda: _build_daily_lines(folder, export_lines),
        )
    )
    known_accounts = union_by_name(
        _accounts_table(production_folder).read(build_schema("account")),
        lines.filter("sale_date IS NULL").select("account"),
    )
    accounts = _accounts_table(folder).replace(known_accounts.distinct())
    rebuilt_partitions = monthly_files_table(folder).replace_slices(lines)
    retained_partitions = set(
        monthly_files_table(production_folder).slices()
    ).difference(rebuilt_partitions)
    partition_paths = [
        *monthly_files_table(folder).folders(rebuilt_partitions),
        *monthly_files_table(production_folder).folders(retained_partitions),
    ]

    staged = _combined_table(folder).stage(
        combined_rows(spark, partition_paths, accounts)
    )
    violations = sell_out.lost_months(
        staged.read(), _combined_table(production_folder).read(staged.read().schema)
    )
    if evaluate_checks("combined_sell_out is not published", violations, strict):
        staged.publish()
    return compute_control_totals(staged.read())


def monthly_files_table(folder: OutputFolder) -> Table:
    """Return the ``monthly_sell_out`` table. Header lines have a null date, so they sort first."""
    partition_columns = {
        "feed": "feed",
        "chain": folder_label("account"),
        "month": "month",
    }
    sort_columns = ["sale_date", "line_id", "line_text"]
    return Table(
        folder,
        "monthly_sell_out",
        TEXT,
        sliced_by=partition_columns,
        sorted_by=sort_columns,
        keeps_backups=False,
    )


def combined_rows(
    spark: SparkSession, partition_paths: list[str], accounts: DataFrame
) -> DataFrame:
    """Read the reportable rows from monthly files. Feed and account are parsed from the path once per file."""
    path_pattern = r"/feed=([^/]+)/chain=([^/]+)/[^/]+/[^/]+\z"
    files = read_files(spark, partition_paths).select(
        "file_path",
        extract_name_part("file_path", path_pattern).alias("origin"),
        percent_decode(extract_name_part("file_path", path_pattern, 2)).alias("chain"),
    )
    layout = when(col("origin") == "daily", sell_out.PIPE_FEED).otherwise(
        sell_out.COMMA_FEED
    )
    files = match(
        files.withColumn("feed", layout),
        accounts.withColumn("chain", folder_label("account")),
        ["chain"],
    )
    lines = spark.read.options(**TEXT.read_options).text(partition_paths)
    lines = lines.selectExpr("value AS line_text", "_metadata.file_path")
    lines = match(lines, materialize(files, "files"), ["file_path"]).withColumn(
        "positions", sell_out.default_field_positions()
    )
    typed_rows = sell_out.cast_sell_out_rows(
        sell_out.extract_text_fields(lines, ["origin", "feed", "account"]),
        ["origin", "account"],
    )
    return filter_without_pushdown(
        typed_rows, sell_out.outcome() == sell_out.REPORTED
    ).withColumnRenamed("origin", "feed")


def compute_control_totals(combined: DataFrame) -> DataFrame:
    sums = (
        F.sum(col(name).cast(AMOUNT_DECIMAL_TYPE)).cast("double").alias(name)
        for name in ("value_idr", "value_qty")
    )
    date_bounds = (
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
    )
    return combined.groupBy(
        "feed",
        "account",
        month_start("sale_date").alias("sales_month"),
        "brand",
        "category",
    ).agg(count("*").alias("row_count"), *sums, *date_bounds)


def _build_branch_lines(folder: OutputFolder, export_lines: DataFrame) -> DataFrame:
    summary, months = branches.merged_pairs(export_lines)
    branches.list_failed_pairs(folder, months)
    evaluate_checks(
        "a branch month is left out",
        describe_key_violations(months.filter("problem IS NOT NULL"), "failed"),
        strict=False,
    )
    measures = map(plain_decimal, ("value_idr", "value_qty"))
    record = csv_record(
        col("sale_date").cast("string"), "branch_name", "product", *measures
    )
    headers = months.filter("problem IS NULL").withColumn(
        "line_text", lit(",".join(sell_out.COMMA_FIELDS.values()))
    )
    lines = union_by_name(summary.withColumn("line_text", record), headers)
    keyed_lines = lines.withColumns(
        {"feed": lit("branch"), "month": month_label("month_start")}
    )
    return keyed_lines.select(*_MONTHLY_FILE_KEY, "sale_date", "line_text")


def _build_daily_lines(folder: OutputFolder, export_lines: DataFrame) -> DataFrame:
    lines = filter_feed_lines(export_lines, "daily")
    file_dates = materialize(daily_windows.extract_file_sale_dates(lines), "days")
    sources = materialize(daily_windows.select_preferred_sources(file_dates), "sources")
    daily_windows.publish_warnings(
        folder, daily_windows.build_coverage_warnings(file_dates, sources)
    )
    key_columns = {"feed": lit("daily"), "month": month_label("sale_date")}
    headers = sources.withColumns(key_columns).select(
        *_MONTHLY_FILE_KEY, lit(daily_windows.HEADER).alias("line_text")
    )
    merged = daily_windows.filter_lines_by_source(lines, sources).withColumns(
        key_columns
    )
    return union_by_name(
        merged.select(*_MONTHLY_FILE_KEY, "sale_date", "line_id", "line_text"),
        headers.distinct(),
    )


def _accounts_table(folder: OutputFolder) -> Table:
    """Return the lookup table of accounts with a monthly file, as folder labels can differ from account names."""
    return Table(folder, "monthly_sell_out_accounts", keeps_backups=False)


def _combined_table(folder: OutputFolder) -> Table:
    return Table(folder, "combined_sell_out")
