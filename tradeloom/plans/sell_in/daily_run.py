"""Daily sell-in pipeline that builds four production tables and promotes them together."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tradeloom.catalog import job
from tradeloom.errors import MissingColumnsError
from tradeloom.execution import run_concurrently
from tradeloom.functions.periods import month_label
from tradeloom.functions.text import or_else
from tradeloom.operators.shaping import conform_to_schema, union_by_name
from tradeloom.parameters import DEFAULT_NOW, read_months
from tradeloom.plans.erp.quarter_report import master_table
from tradeloom.plans.orders.geography import geography_from_inputs, geography_table
from tradeloom.plans.orders.ingest import ORDER_SCHEMA, order_table
from tradeloom.plans.orders.recent import orders_sold_in
from tradeloom.plans.sell_in.deliveries import delivery_table
from tradeloom.plans.sell_in.monthly import offline_sales_of
from tradeloom.plans.sell_in.primary import (
    COMBINED_SCHEMA,
    PRIMARY_SCHEMA,
    combined_rows,
    combined_table,
    primary_rows,
    primary_table,
)
from tradeloom.sinks.guards import check_columns, evaluate_checks
from tradeloom.sinks.outputs import (
    NULL_PARTITION_VALUE,
    StagedVersion,
    OutputFolder,
    Table,
    format_month_partitions,
    format_run_name,
)
from tradeloom.sources.inputs import compute_input_fingerprint, landed_column_problems
from tradeloom.sources.schemas import DATE, LONG, build_schema

# Minimum time between production backups, since the pipeline runs several times a day.
BACKUP_INTERVAL = timedelta(hours=20)

# Columns already announced to downstream consumers, which a staged version may add to production.
EXPECTED_NEW_COLUMNS = ("dispatched_on", "delivered_on")

_GROWING_INPUTS = ("order_reports", "export_lines", "erp_orders", "ledger_rows")
_GEOGRAPHY_INPUTS = ("export_lines", "master_sheets")
_MASTERS = ("customer_master", "product_master", "master_sheets")

_COUNTED_SCHEMAS = {
    "orders": ORDER_SCHEMA,
    "geography": build_schema("order_number"),
    "primary": PRIMARY_SCHEMA,
    "combined": COMBINED_SCHEMA,
}


@job
def daily_sell_in_run(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    months: str = "all",
    new_columns: Sequence[str] = EXPECTED_NEW_COLUMNS,
    dry_run: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build and promote ``orders``, ``geography``, ``primary`` and ``combined``; return control totals.

    Every table is staged first. Nothing is promoted if a staged version fails validation, an input
    has schema drift, or the order table is empty. With ``months``, such as ``prev,current``, only
    those months of the three sales tables are read, rebuilt and overwritten. ``geography`` is rebuilt
    only when its inputs change. A rerun with the same ``now`` and unchanged inputs skips completed
    steps. The totals are computed from production, or from the staged versions in a ``dry_run``.
    """
    folder = OutputFolder(spark, output)
    target_months = read_months(months, now.date())
    drafts = create_versioned_drafts(folder, inputs, now, target_months)
    try:
        _, *schema_problems = run_concurrently(
            spark,
            lambda: build_drafts(spark, inputs, drafts, target_months),
            *(
                partial(landed_column_problems, spark, inputs, name)
                for name in _GROWING_INPUTS
            ),
        )
    except MissingColumnsError as error:
        schema_problems, dry_run = [[str(error)]], False
    problems = [*chain(*schema_problems), *validate_drafts(drafts, new_columns)]
    checks_passed = evaluate_checks("nothing is promoted", problems, strict)
    if checks_passed and not dry_run:
        for draft in drafts:
            promote(draft, now, target_months)
    totals_sources = {
        draft.table.name: draft if dry_run else draft.table for draft in drafts
    }
    return compute_control_totals(
        {
            name: source.read(_COUNTED_SCHEMAS[name])
            for name, source in totals_sources.items()
        }
    )


def production_tables(folder: OutputFolder) -> list[Table]:
    return [
        order_table(folder),
        geography_table(folder),
        primary_table(folder),
        combined_table(folder),
    ]


def create_versioned_drafts(
    folder: OutputFolder, inputs: str, now: datetime, months: list[date] | None
) -> list[StagedVersion]:
    """Create staged versions whose names encode all their dependencies, so a stale one is never reused."""
    sales_fingerprint, geography_fingerprint = run_concurrently(
        folder.spark,
        lambda: compute_input_fingerprint(
            folder.spark, inputs, *_GROWING_INPUTS, *_MASTERS
        ),
        lambda: compute_input_fingerprint(folder.spark, inputs, *_GEOGRAPHY_INPUTS),
    )
    upstream_versions = (
        str(table.state().number)
        for table in (delivery_table(folder), master_table(folder))
    )
    run_name = "-".join(
        [
            format_run_name(now),
            sales_fingerprint,
            *upstream_versions,
            *(f"{month:%y%m}" for month in months or ()),
        ]
    )
    return [
        table.draft(run_name if table.sliced_by else geography_fingerprint)
        for table in production_tables(folder)
    ]


def build_drafts(
    spark: SparkSession,
    inputs: str,
    drafts: Sequence[StagedVersion],
    months: list[date] | None,
) -> None:
    """Write any missing staged versions in dependency order."""
    orders, geography, primary, combined = drafts
    folder = orders.table.folder
    _, _, offline_df = run_concurrently(
        spark,
        lambda: _write_if_missing(
            orders, lambda: orders_sold_in(spark, inputs, folder, months)
        ),
        lambda: _write_if_missing(
            geography, lambda: geography_from_inputs(spark, inputs)
        ),
        lambda: (
            None
            if primary.is_written()
            else offline_sales_of(spark, inputs, str(folder), months)
        ),
    )
    _write_if_missing(
        primary, lambda: primary_rows(spark, inputs, offline_df, orders.read())
    )
    _write_if_missing(combined, lambda: combined_rows(primary.read(), orders.read()))


def validate_drafts(
    drafts: Sequence[StagedVersion], new_columns: Sequence[str]
) -> list[str]:
    problems = []
    for draft in drafts:
        table = draft.table
        if not draft.is_written():
            problems.append(f"{table.name}: there is no draft")
        elif table.name == "orders" and not draft.slices():
            problems.append("orders: no row remains")
        elif table.exists() and not draft.is_published():
            schema_changes = check_columns(
                draft.read().columns, table.read().columns, new_columns
            )
            problems += [f"{table.name}: {change}" for change in schema_changes]
    return problems


def promote(
    draft: StagedVersion, now: datetime, months: list[date] | None = None
) -> None:
    """Publish a staged version, backing up the replaced data unless a recent backup exists."""
    if draft.is_published():
        return
    backup_times = (
        backup_name[: len(format_run_name(now))]
        for backup_name in draft.table.state().backups
    )
    has_recent_backup = any(
        format_run_name(now - BACKUP_INTERVAL) < time <= format_run_name(now)
        for time in backup_times
    )
    backup_at = False if has_recent_backup else now
    if months is not None and draft.table.sliced_by:
        draft.publish_slices(format_month_partitions(months), backup_at=backup_at)
    else:
        draft.publish(backup_at)


def compute_control_totals(dfs_by_table: dict[str, DataFrame]) -> DataFrame:
    """Return row count and quantity per table and month sent. Each month, combined equals orders plus primary."""
    common_schema = build_schema("sent_on", "quantity", sent_on=DATE, quantity=LONG)
    renamed_dfs = {
        name: df.withColumnRenamed("ordered_quantity", "quantity")
        for name, df in dfs_by_table.items()
    }
    union_df = union_by_name(
        *(
            conform_to_schema(df, common_schema).withColumn("table_name", lit(name))
            for name, df in renamed_dfs.items()
        )
    )
    return union_df.groupBy(
        "table_name",
        or_else(month_label("sent_on"), NULL_PARTITION_VALUE).alias("sales_month"),
    ).agg(
        count("*").alias("row_count"), or_else(F.sum("quantity"), 0).alias("quantity")
    )


def _write_if_missing(draft: StagedVersion, build: Callable[[], DataFrame]) -> None:
    if not draft.is_written():
        draft.write(build())
