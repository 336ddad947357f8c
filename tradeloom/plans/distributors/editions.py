"""Compare two uploads at the aggregate, row, column and cell level."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    expr,
    sort_array,
    when,
)

from tradeloom.catalog import job
from tradeloom.execution import materialize
from tradeloom.functions.periods import month_label, quarter_label
from tradeloom.functions.text import or_else
from tradeloom.operators.compare import (
    diff_columns,
    compare_totals,
    reconcile,
    diff_rows,
)
from tradeloom.operators.shaping import create_parameter_df
from tradeloom.parameters import DEFAULT_AS_OF
from tradeloom.plans.distributors.quarters import open_quarters
from tradeloom.plans.distributors.sheets import (
    SHEET_KEY,
    select_edition_versions,
    sale_day,
    units,
)
from tradeloom.sinks.guards import describe_key_violations, evaluate_checks
from tradeloom.sources.inputs import read_input
from tradeloom.sources.schemas import DISTRIBUTOR_COLUMNS

UNDATED = "undated"
OUTSIDE = "outside"
MAX_LOST_MONTH_EXAMPLES = 6

RECONCILED_COLUMNS = (
    "source_file",
    "distributor",
    "sale_date",
    "customer_name",
    "store_type",
    "item_name",
    "salesman",
    "supervisor",
    "city",
    "quantity",
)


@job
def draft_vs_production_metrics(
    spark: SparkSession, inputs: str, *, strict: bool = False
) -> DataFrame:
    """Compare row counts and quantities between the current and previous uploads, per workbook and month.

    Any difference is logged as a failed check, or raised if ``strict``.
    """
    comparison = materialize(
        compare_edition_metrics(_read_editions(spark, inputs)), "comparison"
    )
    mismatched_keys = comparison.filter("verdict = 'DIFF'").select(
        "source_file", "sale_month"
    )
    evaluate_checks(
        "the draft differs from production",
        describe_key_violations(mismatched_keys, "differs"),
        strict,
    )
    return comparison


@job
def edition_row_diff(spark: SparkSession, inputs: str) -> DataFrame:
    """List the rows whose occurrence counts differ between the two uploads."""
    row_diffs = diff_rows(
        _read_editions(spark, inputs), [*SHEET_KEY, *DISTRIBUTOR_COLUMNS]
    )
    return row_diffs.withColumnsRenamed(
        {"old_rows": "previous_rows", "new_rows": "current_rows"}
    )


@job
def edition_column_culprits(spark: SparkSession, inputs: str) -> DataFrame:
    """Report which columns differ for each sheet that changed between the uploads.

    If no column differs, values only moved between rows.
    """
    column_diffs = diff_columns(
        _read_editions(spark, inputs), SHEET_KEY, DISTRIBUTOR_COLUMNS
    )
    return column_diffs.withColumn(
        "differs", expr("lost_cells > 0 OR gained_cells > 0")
    )


@job
def quarter_cell_reconciliation(
    spark: SparkSession, inputs: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile the three open quarters between the current upload and the previously published one.

    Two additional rows summarize records that are ``outside`` those quarters or ``undated``.
    """
    quarters = open_quarters(as_of)
    quarter = or_else(quarter_label("sale_date"), UNDATED)
    versions = (
        _read_editions(spark, inputs)
        .withColumns({"sale_date": sale_day(), "quantity": units()})
        .withColumn(
            "period_name",
            when(quarter.isin(*quarters, UNDATED), quarter).otherwise(OUTSIDE),
        )
    )
    reconciliation = reconcile(
        versions, "period_name", RECONCILED_COLUMNS, "quantity", quarters
    )
    periods = create_parameter_df(
        spark,
        [
            {"period_name": name, "is_quarter": name in quarters}
            for name in (*quarters, OUTSIDE, UNDATED)
        ],
    )
    return (
        periods.join(reconciliation, "period_name", "left")
        .fillna(0)
        .selectExpr(
            "period_name",
            "new_rows AS source_rows",
            "old_rows AS published_rows",
            "new_total AS source_quantity",
            "old_total AS published_quantity",
            "if(is_quarter, cell_diffs, NULL) AS cell_diffs",
            "if(is_quarter, cell_diffs = 0, NULL) AS reconciled",
        )
    )


@job
def lost_coverage_guard(spark: SparkSession, inputs: str) -> DataFrame:
    """Check that each sheet still covers every month of the previous upload, to guard against data loss."""
    return compute_sheet_coverage(_read_editions(spark, inputs))


def compare_edition_metrics(editions: DataFrame) -> DataFrame:
    typed = editions.withColumns(
        {"sale_month": or_else(month_label(sale_day()), UNDATED), "quantity": units()}
    )
    return compare_totals(typed, ["source_file", "sale_month"], ["quantity"])


def compute_sheet_coverage(editions: DataFrame) -> DataFrame:
    current_sale_date = when(col("is_new"), col("day"))
    monthly_stats = (
        editions.withColumn("day", sale_day())
        .groupBy(*SHEET_KEY, month_label("day").alias("month"))
        .agg(
            count_if("is_new").alias("rows"),
            F.min(current_sale_date).alias("first_day"),
            F.max(current_sale_date).alias("last_day"),
        )
    )
    lost_month = when(col("rows") == 0, col("month"))
    return monthly_stats.groupBy(*SHEET_KEY).agg(
        F.sum("rows").alias("current_rows"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        count(lost_month).alias("lost_months"),
        array_join(
            F.slice(sort_array(collect_list(lost_month)), 1, MAX_LOST_MONTH_EXAMPLES),
            ",",
        ).alias("lost_examples"),
        (count(lost_month) == 0).alias("may_publish"),
    )


def _read_editions(spark: SparkSession, inputs: str) -> DataFrame:
    return select_edition_versions(read_input(spark, inputs, "distributor_rows"))
