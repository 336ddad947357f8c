"""Load orders for selected months, using file pruning to avoid scanning the full history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import BooleanType, TimestampType

from tradeloom.functions.periods import month_start
from tradeloom.operators.joins import anti_join, semi_join
from tradeloom.operators.shaping import union_by_name
from tradeloom.paths import ClusterPath
from tradeloom.plans.orders.cells import classify_marketplace
from tradeloom.plans.orders.ingest import (
    filter_accepted_rows,
    build_orders_from_inputs,
    sale_day,
    filter_by_sale_months,
    parse_orders,
)
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_input, read_landed
from tradeloom.sources.payloads import read_files
from tradeloom.sources.schemas import DATE, build_schema

_PART_FILE_KEY = ("part_path", "part_time")
_INDEX_SCHEMA = build_schema(
    *_PART_FILE_KEY,
    "file_name",
    "rejects",
    "sale_month",
    part_time=TimestampType(),
    rejects=BooleanType(),
    sale_month=DATE,
)


def orders_sold_in(
    spark: SparkSession, inputs: str, folder: OutputFolder, months: list[date] | None
) -> DataFrame:
    """Return the order table rows for ``months``, or all rows if it is None.

    An order can arrive in any later report, so files cannot be pruned by name. Instead,
    ``order_report_index`` records the sale months in each landed Parquet file and which reports have
    invalid rows in it. The index is updated incrementally from new files, and files older than the
    oldest one containing a requested month are skipped.
    """
    landed_path = ClusterPath(spark, inputs) / "order_reports.parquet"
    if months is None or not landed_path.exists():
        return filter_by_sale_months(build_orders_from_inputs(spark, inputs), months)
    metadata_columns = (
        "_metadata.file_path AS part_path",
        "_metadata.file_modification_time AS part_time",
    )
    reports = read_landed(spark, inputs, "order_reports", *metadata_columns)
    product_master = read_input(spark, inputs, "product_master")
    index_table = Table(folder, "order_report_index", keeps_backups=False)
    part_files = read_files(spark, [str(landed_path)]).selectExpr(
        "file_path AS part_path", "file_time AS part_time"
    )
    existing_entries = semi_join(
        index_table.read(_INDEX_SCHEMA), part_files, _PART_FILE_KEY
    )
    is_new = _modified_since_filter(
        anti_join(part_files, existing_entries, _PART_FILE_KEY)
    )
    new_entries = union_by_name(
        part_files.filter(is_new),
        _build_index_entries(reports.filter(is_new), product_master),
    )
    index = index_table.replace(
        union_by_name(existing_entries.filter(~is_new), new_entries)
    )

    # Revalidate previously rejected reports, since a corrected version may have replaced them.
    target_entries = index.filter(col("sale_month").isin(months))
    rejected_entries = semi_join(index.filter("rejects"), target_entries, ["file_name"])
    recent_reports = reports.filter(
        _modified_since_filter(union_by_name(target_entries, rejected_entries))
    )
    return filter_by_sale_months(
        parse_orders(filter_accepted_rows(recent_reports), product_master), months
    )


def _build_index_entries(reports: DataFrame, product_master: DataFrame) -> DataFrame:
    flagged = reports.withColumns(
        {"report": col("file_name"), "rejects": classify_marketplace() == "invalid"}
    )
    typed = parse_orders(
        flagged, product_master, also=[*_PART_FILE_KEY, "report", "rejects"]
    )
    return (
        typed.select(*_PART_FILE_KEY, "report", "rejects", month_start(sale_day()))
        .toDF(*_INDEX_SCHEMA.names)
        .distinct()
    )


def _modified_since_filter(part_files: DataFrame) -> Column:
    """Build a predicate matching files modified at or after the oldest of ``part_files``.

    Spark pushes it down to the file listing. It is always false if ``part_files`` is empty.
    """
    (min_mtime_micros,) = part_files.agg(unix_micros(F.min("part_time"))).first()
    return (
        lit(False)
        if min_mtime_micros is None
        else col("part_time") >= timestamp_micros(lit(min_mtime_micros))
    )
