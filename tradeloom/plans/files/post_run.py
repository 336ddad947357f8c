"""Post-run validation of pipeline outputs, since a step can report success without writing anything."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, isnull, lit, max_by, when

from tradeloom.catalog import job
from tradeloom.execution import materialize
from tradeloom.functions.dates import timestamp_ntz_literal
from tradeloom.functions.text import first_match
from tradeloom.operators.baseline import validate_run_counts
from tradeloom.operators.joins import semi_join
from tradeloom.operators.shaping import filter_without_pushdown, records, union_by_name
from tradeloom.parameters import DEFAULT_NOW, month_abbreviation, shift_month
from tradeloom.plans.files.backups import (
    ROW_TOLERANCE_PERCENT,
    SERIES_KEY,
    parse_backup_names,
)
from tradeloom.plans.files.freshness import BUILT_TABLE
from tradeloom.plans.files.listing import dataset, read_dataset
from tradeloom.plans.files.workbooks import MONTHLY_NAME_PATTERN, audit_workbook_folders
from tradeloom.sinks.guards import describe_key_violations, evaluate_checks
from tradeloom.sources.inputs import read_input


@job
def post_run_check(
    spark: SparkSession,
    inputs: str,
    *,
    now: datetime = DEFAULT_NOW,
    run_hours: int = 6,
    strict: bool = False,
) -> DataFrame:
    """Check the sell-in pipeline's output freshness, folder structure and row counts per business unit.

    Returns one ``finding`` and ``severity`` per check and ``subject``. The run is assumed to have
    started ``run_hours`` before ``now``. Failures are logged, or raised if ``strict``.
    """
    files = read_input(spark, inputs, "stored_files")
    checks = {
        "freshness": check_output_freshness(
            files, now.date(), now - timedelta(hours=run_hours)
        ),
        "structure": audit_workbook_folders(
            dataset(files, "monthly")
        ).withColumnRenamed("file_name", "subject"),
        "volume": check_latest_volumes(dataset(files, "backup"), now),
    }
    findings = union_by_name(
        *(df.withColumn("check_name", lit(name)) for name, df in checks.items())
    )
    findings = materialize(
        findings.select("folder", "check_name", "subject", "finding", "severity"),
        "findings",
    )
    failures = findings.filter("severity = 'fail'").drop("severity")
    evaluate_checks(
        "the run is not sound", describe_key_violations(failures, "fails"), strict
    )
    return findings


@job
def workbook_volume_check(
    spark: SparkSession,
    inputs: str,
    *,
    tolerance_percent: int = ROW_TOLERANCE_PERCENT,
    strict: bool = False,
) -> DataFrame:
    """Compare each monthly workbook's row count with the baseline from its business unit's last successful run.

    A month fails if its workbook is ``gone``, ``unreadable`` or ``empty``, or has ``lost_rows`` beyond
    the tolerance; otherwise it is ``kept`` or ``new``. Failures are logged, or raised if ``strict``.
    """
    workbooks = read_dataset(spark, inputs, "monthly")
    run_counts = read_input(spark, inputs, "run_counts")
    findings = materialize(
        check_workbook_volumes(workbooks, run_counts, tolerance_percent), "findings"
    )
    failures = findings.filter("NOT passed").select("folder", "file_name", "finding")
    evaluate_checks(
        "a month has lost rows", describe_key_violations(failures, "fails"), strict
    )
    return findings


def check_workbook_volumes(
    workbooks: DataFrame, run_counts: DataFrame, tolerance_percent: int
) -> DataFrame:
    """Compare current and baseline row counts using a union and a single aggregation.

    If a run recorded a workbook twice, the larger count is the baseline.
    """
    latest_runs = run_counts.groupBy("folder").agg(F.max("noted_at").alias("noted_at"))
    baselines = semi_join(
        run_counts, latest_runs, ["folder", "noted_at"]
    ).withColumnRenamed("row_total", "baseline")
    monthly_workbooks = workbooks.filter(col("file_name").rlike(MONTHLY_NAME_PATTERN))
    aggregations = (
        F.max(name).alias(name) for name in ("file_id", "row_total", "baseline")
    )
    finding = first_match(
        [
            (isnull("file_id"), "gone"),
            (isnull("row_total"), "unreadable"),
            (col("row_total") == 0, "empty"),
            (isnull("baseline"), "new"),
            (
                100 * col("row_total") < (100 - tolerance_percent) * col("baseline"),
                "lost_rows",
            ),
        ],
        "kept",
    )
    findings = (
        union_by_name(monthly_workbooks, baselines)
        .groupBy("folder", "file_name")
        .agg(*aggregations)
        .withColumn("finding", finding)
    )
    return findings.withColumn("passed", col("finding").isin("new", "kept")).drop(
        "file_id"
    )


def check_output_freshness(
    files: DataFrame, today: date, run_start: datetime
) -> DataFrame:
    """Check that the run rewrote the current and previous months' workbooks and the all-time table."""
    months = (shift_month(today, -1), shift_month(today))
    expected_outputs = {
        f"{month:%Y %m} {month_abbreviation(month)}.xlsx": "monthly" for month in months
    }
    expected_outputs[f"{BUILT_TABLE}.parquet"] = "upstream"
    output_predicates = {
        name: (col("dataset") == dataset_name) & (col("file_name") == name)
        for name, dataset_name in expected_outputs.items()
    }
    modified_times = records(
        *(
            {"subject": name, "at": F.max(when(predicate, col("modified_at")))}
            for name, predicate in output_predicates.items()
        )
    )
    finding = first_match(
        [
            (isnull("at"), "missing"),
            (col("at") < timestamp_ntz_literal(run_start), "stale"),
        ],
        "rewritten",
    )
    times_by_unit = (
        files.filter(col("dataset").isin(*expected_outputs.values()))
        .groupBy("folder")
        .agg(modified_times.alias("times"))
    )
    findings = times_by_unit.select("folder", inline("times")).select(
        "folder", "subject", finding.alias("finding")
    )
    return findings.withColumn(
        "severity", expr("if(finding = 'rewritten', 'ok', 'fail')")
    )


def check_latest_volumes(backups: DataFrame, now: datetime) -> DataFrame:
    """Validate the row count of each table's latest run against its previous passing run."""
    runs = filter_without_pushdown(
        parse_backup_names(backups), col("taken_at") <= timestamp_ntz_literal(now)
    ).select(*SERIES_KEY, "taken_at", "row_total")
    validated_runs = validate_run_counts(
        runs, SERIES_KEY, "taken_at", "row_total", ROW_TOLERANCE_PERCENT
    )
    latest_runs = validated_runs.groupBy(*SERIES_KEY).agg(
        max_by("clean", "taken_at").alias("clean")
    )
    return latest_runs.selectExpr(
        "folder",
        "stem AS subject",
        "if(clean, 'kept', 'lost_rows') AS finding",
        "if(clean, 'ok', 'fail') AS severity",
    )
