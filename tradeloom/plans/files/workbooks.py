"""File selection and validation for workbook folders that users and sync clients also write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from tradeloom.catalog import job
from tradeloom.functions.names import (
    sync_conflict_original_name,
    is_lock_file,
    is_workbook,
    with_extension,
)
from tradeloom.functions.text import first_match
from tradeloom.operators.joins import flag_matches, lookup, match
from tradeloom.plans.files.listing import read_dataset

MONTHLY_NAME_PATTERN = r"^\d{4} \d\d [A-Z][a-z]{2}\.xlsx\z"


@job
def input_file_selection(spark: SparkSession, inputs: str) -> DataFrame:
    """Determine which converted CSV files are valid build inputs.

    Lock files, sync-conflict copies and orphaned files with no source workbook would cause double counting.
    """
    return check_conversion_readability(read_dataset(spark, inputs, "order_books"))


@job
def pending_conversions(
    spark: SparkSession, inputs: str, *, only_missing: bool = False
) -> DataFrame:
    """Plan an incremental conversion of workbooks whose CSV is missing or, unless ``only_missing``, stale."""
    return plan_conversions(read_dataset(spark, inputs, "order_books"), only_missing)


@job
def stray_file_check(spark: SparkSession, inputs: str) -> DataFrame:
    """Find the workbooks in a year folder that a roll-up would double-count or silently read as empty."""
    findings = audit_workbook_folders(read_dataset(spark, inputs, "monthly"))
    folder_status = findings.groupBy("folder").agg(
        expr("bool_and(severity != 'fail') AS folder_ok")
    )
    return match(findings, folder_status, ["folder"])


def check_conversion_readability(files: DataFrame) -> DataFrame:
    csv_files = files.filter(col("file_name").endswith(".csv"))
    with_copy_flag = flag_matches(
        csv_files,
        files,
        {"folder": "folder", "file_name": sync_conflict_original_name("file_name")},
        "is_copy",
    )
    workbook_join_keys = {
        "folder": "folder",
        "file_name": with_extension("file_name", ".xlsx"),
    }
    verdict = first_match(
        [
            (is_lock_file("file_name"), "lock"),
            (col("is_copy"), "conflict_copy"),
            (~col("has_workbook"), "orphan"),
        ],
        "read",
    )
    flagged_files = flag_matches(
        with_copy_flag, files, workbook_join_keys, "has_workbook"
    )
    return flagged_files.select(
        "file_id", "folder", "file_name", verdict.alias("verdict")
    )


def plan_conversions(files: DataFrame, only_missing: bool = False) -> DataFrame:
    workbooks = files.filter(
        col("file_name").endswith(".xlsx") & ~is_lock_file("file_name")
    )
    existing_outputs = files.selectExpr(
        "folder", "file_name AS output_name", "modified_at AS output_modified_at"
    )
    needs_update = expr("modified_at > output_modified_at") & (not only_missing)
    verdict = first_match(
        [(isnull("output_modified_at"), "create"), (needs_update, "update")], "skip"
    )
    with_output_name = workbooks.withColumn(
        "output_name", with_extension("file_name", ".csv")
    )
    return lookup(with_output_name, existing_outputs, ["folder", "output_name"]).select(
        "file_id",
        "folder",
        "file_name",
        "output_name",
        "output_modified_at",
        verdict.alias("verdict"),
    )


def audit_workbook_folders(files: DataFrame) -> DataFrame:
    """A year folder should hold monthly workbooks like ``2026 09 Sep.xlsx`` and one ``2026 Report.xlsx``."""
    file_name = col("file_name")
    finding = first_match(
        [
            (file_name.startswith("~$"), "lock"),
            (file_name.rlike(r"^\d{4} Report\.xlsx\z"), "yearly"),
            (~file_name.rlike(MONTHLY_NAME_PATTERN), "stray"),
            (isnull("row_total"), "unreadable"),
            (col("row_total") == 0, "empty"),
        ],
        "monthly",
    )
    severity = first_match(
        [
            (col("finding") == "lock", "warn"),
            (col("finding").isin("yearly", "monthly"), "ok"),
        ],
        "fail",
    )
    workbooks = files.filter(is_workbook(file_name)).select(
        "file_id", "folder", "file_name", finding.alias("finding")
    )
    return workbooks.withColumn("severity", severity)
