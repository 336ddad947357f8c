"""Parse and combine the retail chains' monthly sell-out files, which come in three layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    get,
    isnull,
    least,
    lit,
    lower,
    sequence,
    size,
    substring_index,
    when,
)

from tradeloom.catalog import job
from tradeloom.errors import InputError
from tradeloom.execution import run_concurrently, materialize
from tradeloom.functions.dates import ISO_DATE_OR_TIME, parse_date
from tradeloom.functions.delimited import (
    cell_at,
    csv_cells,
    split_pipe_fields,
    header_position,
)
from tradeloom.functions.numbers import AMOUNT_DECIMAL_TYPE, loose_amount
from tradeloom.functions.periods import month_label
from tradeloom.functions.text import (
    classify,
    contains_any,
    empty_to_null,
    first_match,
    upper_trim,
)
from tradeloom.operators.joins import anti_join
from tradeloom.operators.shaping import (
    create_parameter_df,
    filter_without_pushdown,
    union_by_name,
)
from tradeloom.sinks.guards import (
    check_key_coverage,
    describe_key_violations,
    evaluate_checks,
)
from tradeloom.sinks.listings import write_csv_report
from tradeloom.sinks.outputs import OutputFolder, Table, log_metrics
from tradeloom.sources.inputs import read_input, find_unreadable_files
from tradeloom.sources.lines import (
    FILE_KEY,
    get_lines_after_header,
    filter_feed_lines,
    drop_empty_lines,
    get_first_lines,
)

PIPE_FEED = "sell_out_pipe"
COMMA_FEED = "sell_out_comma"
REPORTED = "reported"
REJECTED_FILE = "rejected_file"

# Fields of a pipe-delimited file, in order.
PIPE_FIELDS = (
    "date_text",
    "branch",
    "category",
    "brand",
    "product",
    "value_text",
    "qty_text",
)
# CSV fields mapped to their header names, in the order used by headerless files.
COMMA_FIELDS = {
    "date_text": "Date",
    "branch": "Branch",
    "product": "Product",
    "value_text": "Value IDR",
    "qty_text": "Value Qty",
}

# CSV files have no brand or category, so each is derived from the product name. The first matching entry applies.
BRAND_KEYWORDS = {"ZELVANI": ("ZELVANI",), "QUORIN LAB": ("QUORIN LAB",)}
CATEGORY_KEYWORDS = {
    "BODY LOTION": ("B.LOT", "HBL"),
    "BODY SERUM": ("B.SRM",),
    "WOMEN PARFUME & EDT": ("EDP", "EXT", "XDP"),
    "SUNSCREEN": ("SUNSCR",),
    "FACIAL WASH SOAP": ("FW",),
    "MOISTURIZER": ("MOIST",),
}


@job
def sell_out_file_read(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Read all sell-out files, with or without headers, into a common set of string columns.

    A file whose first line matches no layout is skipped and listed in ``rejected_sell_out_files``.
    """
    lines = filter_sell_out_lines(read_input(spark, inputs, "export_lines"))
    layouts = materialize(detect_file_layouts(lines), "layouts")
    _write_rejected_files_listing(OutputFolder(spark, output), inputs, layouts)
    return parse_data_lines(lines, layouts)


@job
def store_sell_out_combine(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    chains: Sequence[str] = (),
    dry_run: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Combine all chains' sell-out files into the typed table ``store_sell_out``.

    This is a full refresh, so missing files would erase history. The job fails if any of
    ``chains`` (by default, those already published) has no file, and it does not publish if an
    account would lose a month. ``store_sell_out_accounts`` lists each account's row count and date
    range, and ``rejected_sell_out_files`` lists the files that match no layout.
    """
    folder = OutputFolder(spark, output)
    table = Table(folder, "store_sell_out")
    lines = filter_sell_out_lines(read_input(spark, inputs, "export_lines"))
    layouts = materialize(detect_file_layouts(lines), "layouts")
    sales = filter_without_pushdown(
        cast_sell_out_rows(parse_data_lines(lines, layouts)), outcome() == REPORTED
    )
    published = table.read(sales.schema)
    if lines.isEmpty():
        raise InputError("there is no sell-out file")
    if chains or table.exists():
        require_files(
            lines,
            (
                create_parameter_df(spark, [{"account": name} for name in chains])
                if chains
                else published
            ),
        )

    if dry_run:
        evaluate_checks(
            "store_sell_out would not be published",
            lost_months(sales, published),
            strict,
        )
        for account_summary in summarize_accounts(sales).toLocalIterator():
            log_metrics("store_sell_out_combine (dry run)", account_summary.asDict())
        return sales
    staged, _ = run_concurrently(
        spark,
        lambda: table.stage(sales),
        lambda: _write_rejected_files_listing(folder, inputs, layouts),
    )
    if evaluate_checks(
        "store_sell_out is not published", lost_months(staged.read(), published), strict
    ):
        staged.publish()
        write_csv_report(
            folder, "store_sell_out_accounts", summarize_accounts(staged.read())
        )
    return staged.read()


@job
def sell_out_control_totals(spark: SparkSession, inputs: str) -> DataFrame:
    """Compute row counts and amounts for all sell-out lines, split into reported and dropped by reason.

    Returns one row per account and outcome, plus a total per outcome with a null account. Use the
    reported value to reconcile against the chains' own totals. Lines from rejected files are
    counted but have no amounts, since their fields cannot be parsed.
    """
    lines = filter_sell_out_lines(read_input(spark, inputs, "export_lines"))
    layouts = materialize(detect_file_layouts(lines), "layouts")
    typed_rows = cast_sell_out_rows(parse_data_lines(lines, layouts)).withColumn(
        "outcome", outcome()
    )
    rejected_lines = _filter_data_lines(lines, layouts.filter("reason IS NOT NULL"))
    return compute_control_totals(
        union_by_name(
            typed_rows,
            rejected_lines.select("account", lit(REJECTED_FILE).alias("outcome")),
        )
    )


def filter_sell_out_lines(export_lines: DataFrame) -> DataFrame:
    return drop_empty_lines(filter_feed_lines(export_lines, PIPE_FEED, COMMA_FEED))


def detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Infer each file's field ``positions`` from its first line, or give a ``reason`` to reject the file."""
    is_pipe = col("feed") == PIPE_FEED
    has_header = ~is_pipe & contains_any("header_text", ["date"], ignore_case=True)
    cells = when(is_pipe, split_pipe_fields("header_text")).otherwise(
        csv_cells(lower("header_text"))
    )
    position_by_field = {
        name: header_position("cells", header.lower())
        for name, header in COMMA_FIELDS.items()
    }
    positions_from_header = array(
        *(position_by_field.get(name, lit(0)) for name in PIPE_FIELDS)
    )
    positions = when(has_header, positions_from_header).otherwise(
        default_field_positions()
    )
    has_missing_field = least(*position_by_field.values()) == 0
    reason = first_match(
        [
            (
                has_header & has_missing_field,
                f"the header lacks one of {', '.join(COMMA_FIELDS.values())}",
            ),
            (
                size("cells") < array_max("positions"),
                "the first line has too few fields",
            ),
        ]
    )
    # In a headerless file the first line is data, so header_id points just before it.
    header_id = col("header_id") - (~has_header).cast("int")
    files = (
        get_first_lines(lines)
        .withColumn("cells", cells)
        .withColumn("positions", positions)
    )
    return files.select(
        *FILE_KEY, header_id.alias("header_id"), "positions", reason.alias("reason")
    )


def default_field_positions() -> Column:
    """Return the 1-based field positions for the row's ``feed`` when no header overrides them; 0 means absent."""
    position_by_field = {
        name: position for position, name in enumerate(COMMA_FIELDS, 1)
    }
    comma_positions = lit([position_by_field.get(name, 0) for name in PIPE_FIELDS])
    pipe_positions = sequence(lit(1), lit(len(PIPE_FIELDS)))
    return when(col("feed") == PIPE_FEED, pipe_positions).otherwise(comma_positions)


def parse_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Split the data lines of accepted files into fields."""
    return extract_text_fields(
        _filter_data_lines(lines, filter_without_pushdown(layouts, isnull("reason"))),
        ["line_id", *FILE_KEY],
    )


def extract_text_fields(
    lines: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns``, followed by the string fields at each line's ``positions``."""
    cells = when(col("feed") == PIPE_FEED, split_pipe_fields("line_text")).otherwise(
        csv_cells("line_text")
    )
    fields = (
        empty_to_null(cell_at("cells", get("positions", index))).alias(name)
        for index, name in enumerate(PIPE_FIELDS)
    )
    return lines.withColumn("cells", cells).select(*passthrough_columns, *fields)


def cast_sell_out_rows(
    raw_rows: DataFrame, passthrough_columns: Sequence[str] = ("line_id", "account")
) -> DataFrame:
    is_pipe = col("feed") == PIPE_FEED
    return raw_rows.withColumn("product", upper_trim("product")).select(
        *passthrough_columns,
        parse_date("date_text", ISO_DATE_OR_TIME).alias("sale_date"),
        upper_trim("branch").alias("branch"),
        when(is_pipe, upper_trim("brand"))
        .otherwise(classify("product", BRAND_KEYWORDS))
        .alias("brand"),
        when(is_pipe, upper_trim("category"))
        .otherwise(classify("product", CATEGORY_KEYWORDS))
        .alias("category"),
        "product",
        loose_amount("value_text").alias("value_idr"),
        loose_amount("qty_text").alias("value_qty"),
    )


def outcome() -> Column:
    """Return ``REPORTED`` if a typed row has a date, branch and category, otherwise the reason to drop it."""
    return first_match(
        [(isnull(name), f"no_{name}") for name in ("sale_date", "branch", "category")],
        REPORTED,
    )


def compute_control_totals(typed_rows: DataFrame) -> DataFrame:
    sums = (
        F.sum(col(name).cast(AMOUNT_DECIMAL_TYPE)).cast("double").alias(name)
        for name in ("value_idr", "value_qty")
    )
    date_bounds = (
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
    )
    grouped = typed_rows.groupingSets(
        [["account", "outcome"], ["outcome"]], "account", "outcome"
    )
    return grouped.agg(count("*").alias("row_count"), *date_bounds, *sums)


def summarize_accounts(sales: DataFrame) -> DataFrame:
    return sales.groupBy("account").agg(
        count("*").alias("row_count"),
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
    )


def require_files(lines: DataFrame, expected: DataFrame) -> None:
    """Raise ``InputError`` if an ``account`` in ``expected`` has no file."""
    missing_accounts = anti_join(
        expected.select("account").distinct(),
        lines.select("account").distinct(),
        ["account"],
    )
    if violations := describe_key_violations(missing_accounts, "has no sell-out file"):
        raise InputError("; ".join(violations))


def lost_months(sales: DataFrame, published: DataFrame) -> list[str]:
    month = month_label("sale_date")
    return check_key_coverage(
        sales.withColumn("month", month),
        published.withColumn("month", month),
        ["account", "month"],
    )


def _filter_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the non-header lines of the files in ``layouts``. Pipe-delimited files may repeat a header anywhere."""
    is_header = (col("feed") == PIPE_FEED) & (
        substring_index("line_text", "|", 1) == "MONTH"
    )
    return get_lines_after_header(lines.filter(~is_header), layouts)


def _write_rejected_files_listing(
    folder: OutputFolder, inputs: str, layouts: DataFrame
) -> None:
    unreadable_files = filter_feed_lines(
        find_unreadable_files(folder.spark, inputs, "export_lines"),
        PIPE_FEED,
        COMMA_FEED,
    )
    rejected_files = layouts.filter("reason IS NOT NULL").select(*FILE_KEY, "reason")
    write_csv_report(
        folder,
        "rejected_sell_out_files",
        union_by_name(rejected_files, unreadable_files),
    )
