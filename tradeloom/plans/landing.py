"""Land raw inputs as Parquet tables, with full loads for batch jobs and incremental loads for streaming jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampType

from tradeloom.errors import InputError
from tradeloom.execution import materialize
from tradeloom.operators.compare import compute_ordered_fingerprints
from tradeloom.operators.joins import anti_join, semi_join
from tradeloom.operators.shaping import union_by_name
from tradeloom.paths import ClusterPath
from tradeloom.sinks.journals import Journal
from tradeloom.sinks.listings import write_csv_report
from tradeloom.sinks.outputs import OutputFolder
from tradeloom.sources.inputs import get_latest_arrivals
from tradeloom.sources.raw_files import (
    FILE_TIME_COLUMNS,
    PATH_LEVELS,
    read_raw_files,
    find_pending_paths,
    unreadable,
)
from tradeloom.sources.schemas import INPUT_SCHEMAS, build_schema

# Partition columns for inputs with several record types, so that each job scans only the type it needs.
KIND_COLUMNS = {
    "export_lines": ["feed"],
    "ledger_rows": ["sheet"],
    "distributor_rows": ["edition"],
    "stored_files": ["dataset"],
}

# Inputs whose new data arrives as complete files.
INCREMENTAL_INPUTS = (
    "order_reports",
    "shop_orders",
    "erp_lines",
    "export_lines",
    "report_mails",
)


def land_inputs(spark: SparkSession, inputs: str, output: str) -> list[str]:
    """Land every raw input as a Parquet table in a new folder, so that it is parsed once for all jobs.

    Unreadable files are reported in ``left_out_files`` with the reason.
    """
    raw_folder = ClusterPath(spark, inputs)
    input_names = _list_raw_inputs(raw_folder, PATH_LEVELS)
    for name in input_names:
        df = read_raw_files(raw_folder / name).drop("file_path", "file_time")
        df.write.parquet(
            f"{output}/{name}.parquet",
            partitionBy=KIND_COLUMNS.get(name),
            compression="zstd",
        )
    _write_excluded_files_listing(raw_folder, input_names, OutputFolder(spark, output))
    return input_names


def land_arrivals(spark: SparkSession, inputs: str, output: str) -> list[str]:
    """Append raw files that arrived since the last call to the streaming source tables.

    Each file is loaded in full, with IDs above all existing ones. An overwritten file is reloaded
    only if its content changed; batch jobs then read the new version instead of the earlier rows,
    while streaming jobs see it as an additional delivery. Non-incremental inputs, such as master
    tables, are skipped. Unreadable files are reported in ``left_out_files``.
    """
    raw_folder = ClusterPath(spark, inputs)
    output_folder = OutputFolder(spark, output)
    input_names = _list_raw_inputs(raw_folder, INCREMENTAL_INPUTS)
    for name in input_names:
        partition_columns = {column: column for column in KIND_COLUMNS.get(name, [])}
        _append_new_files(
            raw_folder / name,
            Journal(output_folder, f"{name}.parquet", **partition_columns),
        )
    _write_excluded_files_listing(raw_folder, input_names, output_folder)
    return input_names


def _append_new_files(folder: ClusterPath, table: Journal) -> None:
    if table.path.exists() and not table.path.last("run=*"):
        raise InputError(
            f"{table.path} was landed whole; arrivals need a folder of their own"
        )
    schema = INPUT_SCHEMAS[folder.name]
    id_column, *columns = schema.names
    existing_rows = table.read(
        StructType(
            [
                *schema,
                *build_schema(
                    "file_path", "file_time", "run", file_time=TimestampType()
                ),
            ]
        )
    )
    (max_id,) = existing_rows.agg(F.max(id_column)).first()
    if max_id is None:
        table.append(read_raw_files(folder))
    elif pending_paths := find_pending_paths(folder, existing_rows):
        incoming_rows = materialize(read_raw_files(folder, pending_paths), "arrived")
        content_columns = [name for name in columns if name not in FILE_TIME_COLUMNS]
        incoming_fingerprints = materialize(
            compute_ordered_fingerprints(
                incoming_rows, ["file_path"], id_column, content_columns
            ),
            "contents",
        )
        previous_versions = get_latest_arrivals(
            semi_join(existing_rows, incoming_fingerprints, ["file_path"])
        )
        previous_versions = compute_ordered_fingerprints(
            previous_versions, ["file_path"], id_column, content_columns
        )
        changed_files = anti_join(
            incoming_fingerprints, previous_versions, incoming_fingerprints.columns
        )
        table.append(
            semi_join(incoming_rows, changed_files, ["file_path"]).withColumn(
                id_column, col(id_column) + max_id
            )
        )


def _write_excluded_files_listing(
    raw_folder: ClusterPath, input_names: Iterable[str], output_folder: OutputFolder
) -> None:
    unreadable_files = union_by_name(
        *(
            unreadable(raw_folder / name).select("file_path", "reason")
            for name in input_names
        )
    )
    write_csv_report(output_folder, "left_out_files", unreadable_files)


def _list_raw_inputs(
    raw_folder: ClusterPath, candidate_names: Iterable[str]
) -> list[str]:
    input_names = [name for name in candidate_names if (raw_folder / name).exists()]
    if not input_names:
        raise InputError(f"{raw_folder} has no folder of raw files")
    return input_names
