"""Consolidate distributor sheets and promote uploads to production only when they pass validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tradeloom.catalog import job
from tradeloom.execution import run_concurrently, materialize
from tradeloom.functions.names import folder_label
from tradeloom.functions.numbers import numeral
from tradeloom.functions.text import first_match, one_line, or_else
from tradeloom.operators.compare import (
    union_versions,
    count_rows_by_version,
    has_same_rows,
)
from tradeloom.operators.joins import semi_join
from tradeloom.operators.ordering import get_block_id
from tradeloom.plans.distributors.sheets import (
    MIN_DATED_PERCENT,
    MIN_VOLUME_PERCENT,
    SHEET_KEY,
    edition,
    sale_day,
)
from tradeloom.sinks.guards import check_columns, evaluate_checks, check_min_percent
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_upload
from tradeloom.sources.schemas import DISTRIBUTOR_COLUMNS

BACKUPS_TO_KEEP = 30


@job
def sell_through_compile(
    spark: SparkSession, inputs: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Consolidate all current distributor sheets into the cleaned, typed ``sell_through`` table.

    The staged data is always returned. It is published unless the upload's columns changed, its row
    count dropped by more than 10%, too many rows lack a date, or it matches production, ignoring row order.
    """
    folder = OutputFolder(spark, output)
    table = Table(folder, "sell_through")
    counts = Observation()
    uploads, failures = read_upload(spark, inputs, "distributor_rows")
    sales = normalize_sheet_rows(edition(uploads, "current"))
    staged = table.stage(
        sales.observe(
            counts, count("*").alias("rows"), count("sale_date").alias("dated_rows")
        )
    )

    failures += check_min_percent(
        counts.get["dated_rows"],
        counts.get["rows"],
        MIN_DATED_PERCENT,
        "rows with a date",
    )
    production = table.read() if table.exists() else None
    if production is not None:
        failures += check_columns(sales.columns, production.columns)
        failures += check_min_percent(
            counts.get["rows"], production.count(), MIN_VOLUME_PERCENT, "rows kept"
        )

    if failures:
        outcome = "refused"
    elif production is not None and has_same_rows(
        production.drop("row_id"), staged.read().drop("row_id")
    ):
        outcome = "unchanged"
    else:
        staged.publish()
        outcome = "published"
    expired = table.expired_backups(BACKUPS_TO_KEEP)
    folder.report(
        "sell_through_compile",
        outcome=outcome,
        problems=failures,
        expired_backups=expired,
        **counts.get,
    )
    evaluate_checks("sell_through is not published", failures, strict)
    return staged.read()


@job
def guarded_promotion(
    spark: SparkSession, inputs: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Promote each distributor's new sheet only if it has changed and passes the volume and date checks.

    The production table is ``distributor_sheets``, partitioned by sheet; the first run seeds it from the
    previous edition. Only the partitions of promoted sheets are overwritten, each in full. If the
    upload's columns differ from production's, every sheet that would have been promoted is ``blocked``.
    """
    uploads, schema_changes = read_upload(spark, inputs, "distributor_rows")
    previous = edition(uploads, "previous")
    current = edition(uploads, "current")
    partition_label = folder_label(*SHEET_KEY)
    table = Table(
        OutputFolder(spark, output),
        "distributor_sheets",
        sliced_by={"sheet": partition_label},
        part_by=get_block_id("row_id"),
    )
    is_first_run = not table.exists()
    production = previous if is_first_run else table.read(current.schema)
    if not is_first_run:
        schema_changes += check_columns(current.columns, table.read().columns)
    blocked = not evaluate_checks("no sheet is promoted", schema_changes, strict)

    _, validation_results = run_concurrently(
        spark,
        lambda: (
            table.stage(previous).publish() if is_first_run and not blocked else None
        ),
        lambda: materialize(validate_sheets(production, current, blocked), "verdicts"),
    )
    table.replace_slices(
        semi_join(current, validation_results.filter("verdict = 'promoted'"), SHEET_KEY)
    )
    return validation_results


def normalize_sheet_rows(sheets: DataFrame) -> DataFrame:
    """Trim text and remove line breaks, parse ``sale_date``, and parse ``total`` as a number, defaulting to 0."""
    text_columns = (
        one_line(name).alias(name) for name in (*SHEET_KEY, *DISTRIBUTOR_COLUMNS)
    )
    cleaned = sheets.select("row_id", *text_columns)
    return cleaned.withColumns(
        {"sale_date": sale_day(), "total": or_else(numeral("total"), 0.0)}
    )


def validate_sheets(
    production: DataFrame, incoming: DataFrame, blocked: bool = False
) -> DataFrame:
    """Return a validation result per sheet in either input, with its post-promotion row count as ``final_rows``."""
    sheet_metrics = (
        count_rows_by_version(
            union_versions(production, incoming), [*SHEET_KEY, *DISTRIBUTOR_COLUMNS]
        )
        .groupBy(*SHEET_KEY)
        .agg(
            F.sum("old_rows").alias("production_rows"),
            F.sum("new_rows").alias("draft_rows"),
            F.sum(when(sale_day().isNull(), 0).otherwise(col("new_rows"))).alias(
                "dated_rows"
            ),
            expr("bool_and(old_rows = new_rows) AS is_same"),
        )
    )
    status = first_match(
        [
            (expr("draft_rows = 0"), "missing"),
            (
                expr(f"100 * draft_rows < {MIN_VOLUME_PERCENT} * production_rows"),
                "too_few_rows",
            ),
            (
                expr(f"100 * dated_rows < {MIN_DATED_PERCENT} * draft_rows"),
                "too_few_dates",
            ),
            (col("is_same"), "unchanged"),
        ],
        "blocked" if blocked else "promoted",
    )
    final_rows = expr("if(verdict = 'promoted', draft_rows, production_rows)")
    return (
        sheet_metrics.withColumn("verdict", status)
        .withColumn("final_rows", final_rows)
        .drop("is_same")
    )
