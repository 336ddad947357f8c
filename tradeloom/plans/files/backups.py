"""Retention and volume checks on the ``STEM-yyyyMMdd-HHmm.parquet`` backups that form a table's run history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, substring, when

from tradeloom.catalog import job
from tradeloom.functions.dates import hours_between, timestamp_ntz_literal, parse_time
from tradeloom.functions.names import extract_name_part
from tradeloom.functions.text import or_else
from tradeloom.operators.baseline import validate_run_counts
from tradeloom.operators.ordering import with_running_total
from tradeloom.operators.shaping import filter_without_pushdown, union_by_name
from tradeloom.parameters import DEFAULT_NOW
from tradeloom.plans.files.listing import read_dataset

SERIES_KEY = ("folder", "stem")
BACKUP_TIMESTAMP_FORMAT = "yyyyMMdd-HHmm"
# Corrections remove a few rows between runs; a larger drop indicates a missing source.
ROW_TOLERANCE_PERCENT = 2


@job
def backup_retention_plan(
    spark: SparkSession,
    inputs: str,
    *,
    now: datetime = DEFAULT_NOW,
    keep_newest: int = 3,
    keep_days: int = 3,
) -> DataFrame:
    """Plan which backups to keep under count-based and age-based retention policies. Nothing is deleted.

    The latest backup is always retained, as is any file that does not match the backup naming pattern.
    """
    return evaluate_retention(
        parse_backup_names(read_dataset(spark, inputs, "backup")),
        keep_newest,
        now - timedelta(days=keep_days),
    )


@job
def volume_baseline_check(
    spark: SparkSession, inputs: str, *, tolerance_percent: int = ROW_TOLERANCE_PERCENT
) -> DataFrame:
    """Validate each run's row count against the last passing run of the same table.

    A failing run never becomes the baseline, so the check keeps failing until the row count recovers.
    """
    runs = filter_without_pushdown(
        parse_backup_names(read_dataset(spark, inputs, "backup")), isnotnull("taken_at")
    )
    validated_runs = validate_run_counts(
        runs.drop("size_bytes"), SERIES_KEY, "taken_at", "row_total", tolerance_percent
    )
    return validated_runs.selectExpr(
        "file_id",
        *SERIES_KEY,
        "taken_at AS run_at",
        "row_total",
        "baseline",
        "row_total - baseline AS row_change",
        "clean",
    )


@job
def file_size_check(
    spark: SparkSession, inputs: str, *, min_percent: int = 80
) -> DataFrame:
    """Validate each backup's file size against the last accepted backup of the same table.

    A much smaller file was most likely truncated in transit, and a mirror should keep its existing
    copy. Unlike the row count check, this needs no metadata from the writer.
    """
    backups = filter_without_pushdown(
        parse_backup_names(read_dataset(spark, inputs, "backup")), isnotnull("taken_at")
    )
    return validate_run_counts(
        backups.drop("row_total"),
        SERIES_KEY,
        "taken_at",
        "size_bytes",
        100 - min_percent,
    ).selectExpr(
        "file_id",
        *SERIES_KEY,
        "taken_at",
        "size_bytes",
        "baseline AS accepted_bytes",
        "clean AS accepted",
    )


def parse_backup_names(files: DataFrame) -> DataFrame:
    """Parse ``stem`` and ``taken_at`` from file names; ``taken_at`` is null for non-backup names."""
    pattern = r"^(.+)-\d{8}-\d{4}\.parquet\z"
    timestamp_text = substring(
        "file_name",
        -len(f"{BACKUP_TIMESTAMP_FORMAT}.parquet"),
        len(BACKUP_TIMESTAMP_FORMAT),
    )
    taken_at = when(
        col("file_name").rlike(f"(?s){pattern}"),
        parse_time(timestamp_text, BACKUP_TIMESTAMP_FORMAT),
    )
    stem = extract_name_part("file_name", pattern)
    return files.select(
        "file_id",
        "folder",
        stem.alias("stem"),
        taken_at.alias("taken_at"),
        "row_total",
        "size_bytes",
    )


def evaluate_retention(
    files: DataFrame, keep_newest: int, cutoff: datetime
) -> DataFrame:
    minutes_before_cutoff = F.round(
        hours_between("taken_at", timestamp_ntz_literal(cutoff)) * 60
    ).cast("bigint")
    backups = filter_without_pushdown(files, isnotnull("taken_at")).withColumn(
        "minutes_old", minutes_before_cutoff
    )
    ranked = with_running_total(
        backups, SERIES_KEY, "minutes_old", lit(1), "newest_rank"
    )
    non_backup_files = files.filter("taken_at IS NULL").select("file_id", "folder")
    rank = col("newest_rank")
    return union_by_name(ranked, non_backup_files).select(
        "file_id",
        *SERIES_KEY,
        "taken_at",
        rank.cast("int"),
        or_else(rank <= max(keep_newest, 1), True).alias("keep_by_count"),
        or_else(
            (rank == 1) | (col("taken_at") >= timestamp_ntz_literal(cutoff)), True
        ).alias("keep_by_age"),
    )
