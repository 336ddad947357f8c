"""Preview what a rebuild would change in production before anything is overwritten."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import job
from tradeloom.execution import materialize
from tradeloom.operators.compare import union_versions, compare_totals
from tradeloom.parameters import DEFAULT_AS_OF, read_months
from tradeloom.plans.orders.ingest import (
    build_orders_from_inputs,
    filter_by_sale_months,
)
from tradeloom.plans.sell_in.base import sell_in_base
from tradeloom.plans.sell_in.primary import PRIMARY_SCHEMA, primary_rows, primary_table
from tradeloom.sinks.guards import describe_key_violations, evaluate_checks
from tradeloom.sinks.outputs import OutputFolder, format_month_partitions

COMPARISON_KEY = ("sales_month", "report_source")
COMPARISON_MEASURES = ("quantity", "qty_sales", "qty_return", "revenue")


@job
def sell_in_vs_production(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    months: str = "all",
    as_of: date = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Reconcile primary sales rebuilt from the current inputs against production, per month and source.

    This identifies closed months that were changed by backdated entries and should be rebuilt.
    ``output`` is only read. Any difference is logged as a failed check, or raised if ``strict``.
    """
    selected_months = read_months(months, as_of)
    rebuilt = primary_rows(
        spark,
        inputs,
        sell_in_base(spark, inputs),
        build_orders_from_inputs(spark, inputs),
    )
    partitions = (
        None if selected_months is None else format_month_partitions(selected_months)
    )
    production = primary_table(OutputFolder(spark, output)).read(
        PRIMARY_SCHEMA, partitions
    )
    versions = union_versions(
        production, filter_by_sale_months(rebuilt, selected_months)
    )
    comparison = materialize(
        compare_totals(versions, COMPARISON_KEY, COMPARISON_MEASURES), "comparison"
    )
    mismatched_keys = comparison.filter("verdict = 'DIFF'").select(*COMPARISON_KEY)
    evaluate_checks(
        "the inputs differ from production",
        describe_key_violations(mismatched_keys, "differs"),
        strict,
    )
    return comparison
