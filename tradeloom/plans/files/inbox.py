"""Ingest the daily store and stock archives that retail chains deliver to the inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    concat_ws,
    count,
    create_map,
    date_sub,
    expr,
    isnull,
    length,
    lit,
    md5,
    min_by,
    nullif,
    posexplode,
    posexplode_outer,
    sha2,
    struct,
    substring_index,
    try_element_at,
    when,
)

from tradeloom.catalog import job
from tradeloom.execution import run_concurrently, materialize
from tradeloom.formats import TEXT
from tradeloom.functions.dates import COMPACT_DATE, ISO_DATE, parse_date
from tradeloom.functions.names import folder_label, extract_name_part, with_extension
from tradeloom.functions.text import first_match, or_else
from tradeloom.operators.choosing import collect_examples
from tradeloom.operators.joins import flag_matches, semi_join, lookup, match
from tradeloom.operators.ordering import get_block_id
from tradeloom.plans.files.listing import dataset, read_dataset
from tradeloom.sinks.guards import describe_key_violations, evaluate_checks
from tradeloom.sinks.listings import write_csv_report
from tradeloom.sinks.named_files import save_files
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.archives import split_chunk_lines, unpack_files, unpacked_bytes
from tradeloom.sources.inputs import read_input

MAX_BAD_FILES = 5
MAX_BAD_NAME_EXAMPLES = 10

# Maps each window file's name prefix to the number of days the file must cover.
WINDOW_DAYS = {"DAILY_STORE_PERFORMANCE": 7, "DAILY_STOCK_BRANCH": 3}


@job
def archive_unpack(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Unpack the inbox's nested archives into numbered text lines.

    A file with any read error produces no lines and is reported in ``unreadable_archives``.
    """
    chunks = unpack_chunks(read_dataset(spark, inputs, "inbox"))
    unreadable_files = chunks.filter("error IS NOT NULL").select(
        "file_id", "folder", "file_name", "error"
    )
    write_csv_report(
        OutputFolder(spark, output), "unreadable_archives", unreadable_files
    )
    return split_numbered_lines(chunks).select("file_id", "line_no", "line_text")


@job
def bad_file_budget(
    spark: SparkSession, inputs: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Load each folder's readable files into ``inbox_lines``, unless more than five are unreadable.

    A few corrupt downloads are expected. Exceeding the threshold indicates a broken source, so that
    folder's existing partition is left unchanged.
    """
    chunks = unpack_chunks(read_dataset(spark, inputs, "inbox"))
    error_budgets = materialize(check_folder_error_budgets(chunks), "budgets")
    partition_value = folder_label("folder")
    table = Table(
        OutputFolder(spark, output),
        "inbox_lines",
        TEXT,
        sliced_by={"unit": partition_value},
        sorted_by=["file_id", "line_no"],
        part_by=struct("file_id", get_block_id("line_no")),
    )
    lines_to_load = split_numbered_lines(
        semi_join(chunks, error_budgets.filter("NOT aborted"), ["folder"])
    ).filter("line_text != ''")
    empty_partitions = error_budgets.filter("NOT aborted AND loaded_lines = 0").select(
        partition_value
    )
    staged_write, partitions_to_drop, violations = run_concurrently(
        spark,
        lambda: table.stage(lines_to_load),
        lambda: [f"unit={name}" for (name,) in empty_partitions.toLocalIterator()],
        lambda: describe_key_violations(
            error_budgets.filter("aborted").select("folder"),
            "has too many unreadable files",
        ),
    )
    staged_write.publish_slices(retire=partitions_to_drop)
    evaluate_checks("not every folder is loaded", violations, strict)
    return error_budgets


@job
def window_archive_publish(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Unpack new store and stock window files and publish those that span exactly the expected date range.

    Each is written to ``windows/<folder>/<name>.csv`` unless that file exists. Files that have the
    wrong dates or are unreadable are reported in ``refused_windows``.
    """
    output_folder = OutputFolder(spark, output)
    window_files = parse_window_file_names(read_input(spark, inputs, "stored_files"))
    validation_results = materialize(validate_window_files(window_files), "verdicts")
    path = concat_ws(
        "/", folder_label("folder"), folder_label(with_extension("file_name", ".csv"))
    )
    # A window may arrive both zipped and uncompressed; deduplicate by path, keeping the lowest file_id.
    accepted_files = (
        validation_results.filter("verdict = 'publish'")
        .groupBy(path.alias("path"))
        .agg(F.min("file_id").alias("file_id"))
    )
    files_to_publish = match(
        window_files.select("file_id", "payload"), accepted_files, ["file_id"]
    )
    run_concurrently(
        spark,
        lambda: save_files(
            files_to_publish, output_folder.path / "windows", decode=unpacked_bytes
        ),
        lambda: write_csv_report(
            output_folder,
            "refused_windows",
            validation_results.filter("verdict IN ('wrong_dates', 'unreadable')"),
        ),
    )
    return validation_results


@job
def file_content_manifest(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Publish ``inbox_manifest`` with each file's size, checksums and the earlier file it duplicates, if any."""
    return Table(OutputFolder(spark, output), "inbox_manifest").replace(
        build_manifest(read_dataset(spark, inputs, "inbox"))
    )


def unpack_chunks(inbox: DataFrame) -> DataFrame:
    """Unpack files into text chunks and materialize the result for reuse."""
    return materialize(
        unpack_files(inbox.select("file_id", "folder", "file_name", "payload")),
        "chunks",
    )


def split_numbered_lines(chunks: DataFrame) -> DataFrame:
    lines = chunks.select(
        "*", posexplode(split_chunk_lines()).alias("offset", "line_text")
    )
    return lines.withColumn("line_no", expr("first_line_no + offset")).drop(
        "text", "first_line_no", "offset"
    )


def check_folder_error_budgets(chunks: DataFrame) -> DataFrame:
    non_empty_line_count = array_size(array_remove(split_chunk_lines(), ""))
    folder_totals = chunks.groupBy("folder").agg(
        expr("count_if(first_line_no = 1) AS file_count"),
        count("error").alias("bad_files"),
        or_else(F.sum(non_empty_line_count), 0).alias("lines"),
    )
    bad_files = chunks.filter("error IS NOT NULL").select("folder", "file_name")
    bad_name_examples = collect_examples(
        bad_files,
        ["folder"],
        "file_name",
        order="file_name",
        count=MAX_BAD_NAME_EXAMPLES,
        separator="|",
        name="names",
    )
    exceeds_budget = col("bad_files") > MAX_BAD_FILES
    return lookup(folder_totals, bad_name_examples, ["folder"]).select(
        "folder",
        "file_count",
        "bad_files",
        or_else("names").alias("bad_names"),
        exceeds_budget.alias("aborted"),
        when(exceeds_budget, 0).otherwise(col("lines")).alias("loaded_lines"),
    )


def parse_window_file_names(stored_files: DataFrame) -> DataFrame:
    """Return the inbox's window files with the date range implied by each name and an ``is_published`` flag."""
    name_pattern = rf"^({'|'.join(WINDOW_DAYS)})_(\d{{8}})_.*\.(?:zip|csv)\z"
    days_by_prefix = create_map(
        *(lit(part) for entry in WINDOW_DAYS.items() for part in entry)
    )
    window_files = (
        dataset(stored_files, "inbox")
        .withColumn(
            "window_end",
            parse_date(extract_name_part("file_name", name_pattern, 2), COMPACT_DATE),
        )
        .filter("window_end IS NOT NULL")
        .withColumn(
            "window_start",
            date_sub(
                "window_end",
                try_element_at(
                    days_by_prefix, extract_name_part("file_name", name_pattern)
                )
                - 1,
            ),
        )
    )
    join_keys = {"folder": "folder", "file_name": with_extension("file_name", ".csv")}
    return flag_matches(
        window_files, dataset(stored_files, "published"), join_keys, "is_published"
    )


def validate_window_files(window_files: DataFrame) -> DataFrame:
    """Validate each window file's first and last dates against its expected date range.

    Published files are not unpacked again. A file's first non-empty line is treated as its header.
    """
    chunks = unpack_files(
        window_files.filter("NOT is_published").select("file_id", "payload")
    )
    lines = chunks.filter("error IS NULL").select(
        "file_id",
        "starts_content",
        posexplode_outer(array_remove(split_chunk_lines(), "")).alias(
            "offset", "line_text"
        ),
    )
    data_line = when(~expr("starts_content AND offset = 0"), col("line_text"))
    dated_lines = lines.select(
        "file_id",
        data_line.alias("data"),
        parse_date(substring_index(data_line, "|", 1), ISO_DATE).alias("day"),
    )
    file_stats = dated_lines.groupBy("file_id").agg(
        count("data").alias("row_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    verdict = first_match(
        [
            (col("is_published"), "already_published"),
            (isnull("row_count"), "unreadable"),
            (expr("first_day = window_start AND last_day = window_end"), "publish"),
        ],
        "wrong_dates",
    )
    return lookup(window_files, file_stats, ["file_id"]).select(
        "file_id",
        "folder",
        "file_name",
        "window_end",
        verdict.alias("verdict"),
        "row_count",
        "first_day",
        "last_day",
    )


def build_manifest(inbox: DataFrame) -> DataFrame:
    """Compute file sizes and checksums, and identify duplicate payloads within each folder.

    The file with the earliest modification time is the original, with ties broken by file name.
    """
    checksums = inbox.filter("payload IS NOT NULL").select(
        "folder",
        "file_name",
        "modified_at",
        length("payload").cast("bigint").alias("byte_count"),
        md5("payload").alias("md5"),
        sha2("payload", 256).alias("sha256"),
    )
    checksums = materialize(checksums, "digests")
    original_name = min_by("file_name", struct("modified_at", "file_name")).alias(
        "original"
    )
    with_original = match(
        checksums,
        checksums.groupBy("folder", "sha256").agg(original_name),
        ["folder", "sha256"],
    )
    return with_original.select(
        *checksums.columns, nullif("original", "file_name").alias("copy_of")
    )
