"""Where orders went: the warehouses' order-number files, with cities in their standard spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    asc_nulls_last,
    col,
    count,
    lit,
    lower,
    size,
    transform,
)

from tradeloom.catalog import job
from tradeloom.errors import InputError
from tradeloom.execution import materialize
from tradeloom.functions.delimited import cell_at, csv_cells, header_position
from tradeloom.functions.names import safe_column_name
from tradeloom.functions.text import contains_any, first_match, tokens_to_null, trim
from tradeloom.operators.choosing import keep_first_per_key
from tradeloom.operators.joins import lookup
from tradeloom.operators.ordering import with_row_number
from tradeloom.plans.masters import UNKNOWN, sheet
from tradeloom.sinks.listings import write_csv_report
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_input
from tradeloom.sources.lines import (
    FILE_KEY,
    get_lines_after_header,
    filter_feed_lines,
    drop_empty_lines,
    get_first_lines,
)

# Map column names to source headers. The dispatch date is an announced schema addition, so it is optional.
EXPECTED_HEADERS = {
    "order_number": "Order Number",
    "province": "Province",
    "city": "City",
}
KNOWN_HEADERS = {**EXPECTED_HEADERS, "dispatch_date": "Dispatch Date"}


@job
def order_geography(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Enrich each order with its standard city and province.

    Publishes the ``geography`` table and an ``unmatched_cities`` report for the master data owner.
    """
    folder = OutputFolder(spark, output)
    geography = geography_table(folder).replace(geography_from_inputs(spark, inputs))
    write_csv_report(
        folder, "unmatched_cities", unmatched_cities(geography), ["work_rank"]
    )
    return geography


@job
def unmatched_cities_worklist(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """List the province and city spellings in orders that have no standard city yet."""
    locations = parse_order_locations(
        read_input(spark, inputs, "export_lines")
    ).distinct()
    worklist = unmatched_cities(
        with_standard_city(locations, read_input(spark, inputs, "master_sheets"))
    )
    write_csv_report(
        OutputFolder(spark, output), "unmatched_cities", worklist, ["work_rank"]
    )
    return worklist


@job
def csv_header_drift(spark: SparkSession, inputs: str) -> DataFrame:
    """Check each order-number file's header against the expected columns and derive warehouse-safe names."""
    return validate_headers(read_input(spark, inputs, "export_lines"))


def geography_table(folder: OutputFolder) -> Table:
    return Table(folder, "geography")


def geography_from_inputs(spark: SparkSession, inputs: str) -> DataFrame:
    """Build the rows of the geography table.

    Fails on missing inputs to avoid overwriting the table with empty or unmatched data.
    """
    export_lines = read_input(spark, inputs, "export_lines")
    if _filter_order_number_lines(export_lines).isEmpty():
        raise InputError("no order_city file has order_number in its name")
    master_sheets = read_input(spark, inputs, "master_sheets")
    return with_standard_city(
        parse_order_locations(export_lines).distinct(), master_sheets
    )


def parse_order_locations(export_lines: DataFrame) -> DataFrame:
    """The known columns of all order-number files, each file read by its own header."""
    lines = drop_empty_lines(_filter_order_number_lines(export_lines))
    positions = _parse_headers(lines).select(
        *FILE_KEY,
        "header_id",
        *(
            header_position("keys", header.lower()).alias(f"{name}_at")
            for name, header in KNOWN_HEADERS.items()
        ),
    )
    return (
        get_lines_after_header(lines, materialize(positions, "positions"))
        .withColumn("cells", csv_cells("line_text"))
        .select(
            *(
                tokens_to_null(cell_at("cells", col(f"{name}_at"))).alias(name)
                for name in KNOWN_HEADERS
            )
        )
    )


def with_standard_city(locations: DataFrame, master_sheets: DataFrame) -> DataFrame:
    """Add ``standard_city`` and ``standard_province`` with a case-sensitive, null-safe join on the trimmed city."""
    city_mappings = sheet(master_sheets, "city").select(
        "row_id",
        trim("city").alias("spelling"),
        "standard_city",
        col("province").alias("standard_province"),
    )
    city_lookup = keep_first_per_key(city_mappings, ["spelling"]).drop("row_id")
    enriched = lookup(
        locations, city_lookup, {"spelling": trim("city")}, null_matches=True
    )
    return enriched.fillna(UNKNOWN, ["standard_city", "standard_province"])


def unmatched_cities(geography: DataFrame) -> DataFrame:
    unmatched_counts = (
        geography.filter(col("standard_city") == UNKNOWN)
        .groupBy(trim("province").alias("province"), trim("city").alias("city"))
        .agg(count("*").alias("row_count"))
    )
    return with_row_number(
        unmatched_counts,
        [],
        [asc_nulls_last("province"), asc_nulls_last("city")],
        "work_rank",
    )


def validate_headers(export_lines: DataFrame) -> DataFrame:
    """Check each file's header for schema drift.

    The verdict is the first that applies: ``missing`` (an expected column is absent), ``collision``
    (duplicate sanitized names), ``added`` (an unknown column) or ``ok``.
    """
    known_headers = [header.lower() for header in KNOWN_HEADERS.values()]
    headers = _parse_headers(
        drop_empty_lines(filter_feed_lines(export_lines, "order_city"))
    ).withColumns(
        {
            "missing_columns": F.filter(
                lit(list(EXPECTED_HEADERS.values())),
                lambda name: ~array_contains("keys", lower(name)),
            ),
            "added_columns": F.filter(
                "names", lambda name: ~lower(name).isin(known_headers)
            ),
            "safe_names": transform("names", safe_column_name),
        }
    )
    distinct_safe_names = array_distinct(transform("safe_names", lower))
    status = first_match(
        [
            (size("missing_columns") > 0, "missing"),
            (size(distinct_safe_names) < size("safe_names"), "collision"),
            (size("added_columns") > 0, "added"),
        ],
        "ok",
    )
    delimited_columns = (
        array_join(name, "|").alias(name)
        for name in ("missing_columns", "added_columns", "safe_names")
    )
    return headers.select(
        "account", "file_name", *delimited_columns, status.alias("verdict")
    )


def _filter_order_number_lines(export_lines: DataFrame) -> DataFrame:
    return filter_feed_lines(export_lines, "order_city").filter(
        contains_any("file_name", ["order_number"], ignore_case=True)
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header into trimmed ``names`` and their lowercase ``keys``."""
    headers = get_first_lines(lines).withColumn(
        "names", transform(csv_cells("header_text"), trim)
    )
    return headers.withColumn("keys", transform("names", lower))
