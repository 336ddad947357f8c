"""Export and parse the ERP sales pivot, an eleven-level outline with a subtotal on every line.

A pivot file has three header lines. Each data line has a label, indented five spaces per level,
followed by pipe-delimited measures: five totals across all teams, then five for each team.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    call_function,
    col,
    concat,
    concat_ws,
    date_format,
    floor,
    get,
    isnotnull,
    lit,
    ltrim,
    octet_length,
    posexplode,
    repeat,
    substring_index,
    transform,
    when,
)

from tradeloom.catalog import job
from tradeloom.errors import InputError
from tradeloom.execution import materialize
from tradeloom.formats import TEXT
from tradeloom.functions.dates import DAY_MONTH_NAME_DATE, parse_date
from tradeloom.functions.delimited import split_pipe_fields
from tradeloom.functions.names import extract_name_part
from tradeloom.functions.numbers import numeral
from tradeloom.functions.periods import local_day, quarter_label
from tradeloom.functions.text import (
    contains_any,
    join_lines,
    or_else,
    replace_each,
    trim,
)
from tradeloom.operators.hierarchy import compute_subtotals, flatten_outline
from tradeloom.operators.shaping import filter_without_pushdown, union_by_name
from tradeloom.parameters import DEFAULT_AS_OF, read_quarters
from tradeloom.plans.erp.scope import read_erp_lines
from tradeloom.sinks.outputs import OutputFolder, Table, format_quarter_partitions
from tradeloom.sources.inputs import read_input
from tradeloom.sources.lines import (
    FILE_KEY,
    get_lines_after_header,
    extract_banners,
    filter_feed_lines,
)
from tradeloom.sources.schemas import ERP_DIMENSIONS, ERP_MEASURES

HEADER_LINES = 3
INDENT = 5
TOTAL_LABEL = "Total"
EMPTY_LABEL = "None"
# Item names of goods are prefixed with a barcode starting with 8; services and fees have no such prefix.
GOODS_MARKER = "[8"

CONFIRMED_STATUSES = ("Sales Done", "Sales Order")
OWN_COMPANY = "arvelu"
PIVOT_LEVELS = ("order_day", *ERP_DIMENSIONS)


@job
def erp_pivot_export(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    quarters: str = "all",
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Roll up confirmed offline sales over the eleven-level hierarchy, per sales team and local quarter.

    For each of the ``quarters``, writes subtotals to ``erp_pivot_totals`` and a human-readable
    outline to ``erp_pivot``.
    """
    folder = OutputFolder(spark, output)
    partition_spec = {"quarter": "local_quarter"}
    totals = compute_pivot_totals(read_erp_lines(spark, inputs, quarters, as_of))
    target_partitions = format_quarter_partitions(read_quarters(quarters, as_of))
    staged_totals = Table(folder, "erp_pivot_totals", sliced_by=partition_spec).stage(
        totals, also_empty=target_partitions
    )
    outline_table = Table(
        folder,
        "erp_pivot",
        TEXT,
        sliced_by=partition_spec,
        sorted_by=[asc_nulls_last("header_no"), "path"],
    )
    staged_outline = outline_table.stage(render_outline_lines(staged_totals.read()))
    staged_totals.publish_slices()
    staged_outline.publish_slices(retire=target_partitions)
    return staged_totals.read()


@job
def erp_pivot_unnest(spark: SparkSession, inputs: str) -> DataFrame:
    """Flatten pivot files back into one row per product line, with all eleven levels filled in."""
    return parse_product_lines(read_input(spark, inputs, "export_lines"))


def compute_pivot_totals(erp_lines: DataFrame) -> DataFrame:
    sales = erp_lines.filter(
        isnotnull("ordered_at")
        & trim("order_status").isin(*CONFIRMED_STATUSES)
        & contains_any("level1", ["offline"], ignore_case=True)
        & ~contains_any("customer_name", [OWN_COMPANY], ignore_case=True)
    )
    order_day = local_day("ordered_at")
    labelled = sales.fillna(EMPTY_LABEL).withColumns(
        {
            "local_quarter": quarter_label(order_day),
            "order_day": order_day,
            **{name: or_else(name, 0.0) for name in ERP_MEASURES},
        }
    )
    totals = compute_subtotals(
        labelled, ["local_quarter", "team"], PIVOT_LEVELS, ERP_MEASURES
    )
    return totals.withColumn("order_day", date_format("order_day", DAY_MONTH_NAME_DATE))


def render_outline_lines(totals: DataFrame) -> DataFrame:
    """Render each quarter's outline as ``line_text``, with teams pivoted to columns and 0 for missing values.

    ``path`` concatenates a line's labels, each followed by a newline. A parent's path is a prefix of
    its children's paths, so sorting by ``path`` puts each parent directly before its children.
    """
    teams = _collect_teams(totals)
    team_filters = [lit(True), *(col("team") == team for team in teams)]
    sums = array(
        *(
            F.sum(when(team_filter, col(name)))
            for team_filter in team_filters
            for name in ERP_MEASURES
        )
    )
    sortable_day = parse_date("order_day", DAY_MONTH_NAME_DATE).cast("string")
    path = concat_ws(
        "\n", lit(TOTAL_LABEL), sortable_day, *map(join_lines, PIVOT_LEVELS), lit("")
    )
    nodes = totals.groupBy("local_quarter", "depth", path.alias("path")).agg(
        sums.alias("sums")
    )

    label = _sanitize_label(substring_index(substring_index("path", "\n", -2), "\n", 1))
    cells = array_join(transform("sums", _format_quantity), "|", null_replacement="0")
    line = concat(repeat(lit(" " * INDENT), "depth"), label, lit("|"), cells)
    quarters = totals.filter("depth = 0").select("local_quarter").distinct()
    headers = quarters.select(
        "*", posexplode(_render_header_lines(teams)).alias("header_no", "line_text")
    )
    return union_by_name(
        nodes.select("local_quarter", "path", line.alias("line_text")), headers
    )


def parse_product_lines(
    export_lines: DataFrame, quarters: list[str] | None = None
) -> DataFrame:
    """Parse goods lines from pivot files, optionally limited to files whose names match ``quarters``."""
    levels = ("created_on", *ERP_DIMENSIONS)
    lines = filter_feed_lines(export_lines, "pivot")
    if quarters is not None:
        lines = lines.filter(file_quarter().isin(quarters))
    indent = octet_length("line_text") - octet_length(ltrim("line_text"))
    headers = materialize(
        extract_banners(lines, HEADER_LINES).drop("banner"), "headers"
    )
    labelled = (
        get_lines_after_header(lines, filter_feed_lines(headers, "pivot"))
        .withColumns({"depth": floor(indent / INDENT), "line_text": ltrim("line_text")})
        .withColumn("label", substring_index("line_text", "|", 1))
        .withColumn("label", trim("label"))
    )
    outline = filter_without_pushdown(
        labelled,
        col("depth").between(1, len(levels)) & ~col("label").isin("", TOTAL_LABEL),
    )
    product_lines = flatten_outline(outline, FILE_KEY, "line_id", levels).filter(
        (col("depth") == len(levels)) & col("label").contains(GOODS_MARKER)
    )
    return product_lines.withColumn("fields", split_pipe_fields("line_text")).select(
        "line_id",
        "account",
        file_quarter().alias("report_quarter"),
        parse_date("created_on", DAY_MONTH_NAME_DATE).alias("created_on"),
        *ERP_DIMENSIONS,
        *(
            numeral(get("fields", index)).alias(name)
            for index, name in enumerate(ERP_MEASURES, 1)
        ),
    )


def file_quarter() -> Column:
    return extract_name_part("file_name", r"(\d{4}Q[1-4])")


def list_exported_quarters(export_lines: DataFrame) -> list[str]:
    """Return the quarters that have a pivot file, in ascending order."""
    files = filter_feed_lines(export_lines, "pivot").select("file_name").distinct()
    return sorted(
        quarter
        for (quarter,) in files.select(file_quarter()).dropna().distinct().collect()
    )


def _collect_teams(totals: DataFrame) -> list[str]:
    """Collect the sorted team names. Teams become columns, so ``spark.sql.pivotMaxValues`` is enforced."""
    limit = int(totals.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    teams = [
        team
        for (team,) in totals.filter("depth = 0")
        .select("team")
        .distinct()
        .take(limit + 1)
    ]
    if len(teams) > limit:
        raise InputError(
            f"more than {limit} teams cannot stand side by side; raise spark.sql.pivotMaxValues"
        )
    return sorted(teams)


def _render_header_lines(teams: list[str]) -> Column:
    padding = lit("|" * (len(ERP_MEASURES) - 1))
    team_headers = [
        concat(lit("|"), _sanitize_label(lit(name)), padding)
        for name in ("All teams", *teams)
    ]
    measure_headers = "".join(
        f"|{name.replace('_', ' ').title()}" for name in ERP_MEASURES
    )
    return array(
        lit(f"|{TOTAL_LABEL}"),
        concat(*team_headers),
        lit(measure_headers * len(team_headers)),
    )


def _format_quantity(quantity: Column) -> Column:
    """Format with at most four decimals to hide floating-point differences caused by summation order."""
    integer_part = quantity.try_cast("bigint")
    decimal_text = call_function("format_number", quantity, lit("0.####"))
    return when(quantity == integer_part, integer_part.cast("string")).otherwise(
        decimal_text
    )


def _sanitize_label(label: Column) -> Column:
    return replace_each(label, [(separator, " ") for separator in "|\r\n"])
