"""Versioned output tables: immutable folders of plain files, published by an atomic commit.

Output folder layout::

    orders/_versions/<time>/month=2026-09/...   data written by one run, here partitioned by month
    orders/_commits/0000000007.json             the latest commit maps each partition to its version
    orders/_drafts/<run>.json                   the version that a named run has finished staging
    _reports/<job>/<time>.json                  metrics reported by a run

Spark writes only to new version folders, and data is never moved or deleted. Readers of the latest
commit therefore get a consistent snapshot that stays readable after later commits.
Files already in a table's folder before its first commit are adopted in place.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from datetime import date, datetime, timezone
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, lit
from pyspark.sql.types import StructType

from tradeloom.errors import InputError
from tradeloom.execution import (
    create_scratch_folder,
    estimate_task_count,
    writer_with_defaults,
)
from tradeloom.formats import PARQUET, FileFormat
from tradeloom.functions.text import ColumnOrName, as_column, or_else
from tradeloom.operators.joins import flag_matches
from tradeloom.operators.shaping import create_empty_df
from tradeloom.paths import ClusterPath
from tradeloom.sinks.commits import (
    ADOPTED_VERSION,
    ROOT_PARTITION,
    Commit,
    read_latest_commit,
    filter_partitions,
    write_commit,
    write_json_atomically,
)

log = logging.getLogger(__name__)

VERSIONS_DIR = "_versions"
NULL_PARTITION_VALUE = "none"

# By default a task buffers all its rows to sort them by partition. With one open writer per partition it streams
# them instead. 40 writers cover three years of monthly partitions; beyond that, a task sorts its remaining rows.
_PARTITION_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


def format_run_name(now: datetime) -> str:
    """Format a timestamp as a run folder name that sorts chronologically."""
    return f"{now:%Y%m%d-%H%M%S}"


def generate_version_id(now: datetime | None = None) -> str:
    """Generate a unique folder name that sorts chronologically. Defaults to the current time."""
    now = now or datetime.now(timezone.utc)
    return f"{format_run_name(now)}-{now:%f}-{uuid.uuid4().hex[:6]}"


def format_month_partitions(months: Iterable[date] | None) -> list[str]:
    return [f"month={month:%Y-%m}" for month in months or ()]


def format_quarter_partitions(quarters: Iterable[str] | None) -> list[str]:
    return [f"quarter={name}" for name in quarters or ()]


def build_partition_columns(exprs: Mapping[str, ColumnOrName]) -> dict[str, Column]:
    return {
        name: or_else(as_column(expr).cast("string"), NULL_PARTITION_VALUE)
        for name, expr in exprs.items()
    }


def log_metrics(job: str, metrics: Mapping[str, object]) -> str:
    """Log a run's metrics as JSON and return the JSON string."""
    metrics_json = json.dumps(metrics, default=str)
    log.info("%s: %s", job, metrics_json)
    return metrics_json


class OutputFolder:
    """A job's output location. Defaults to a scratch folder that lasts until the application exits."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.path = (
            create_scratch_folder(spark, "output")
            if location is None
            else ClusterPath(spark, location)
        )

    def __str__(self) -> str:
        return str(self.path)

    def report(self, job: str, **metrics: object) -> None:
        """Log a run's metrics and save them alongside the tables."""
        (self.path / "_reports" / job / f"{generate_version_id()}.json").write_text(
            log_metrics(job, metrics)
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A versioned output table.

    ``sliced_by`` maps partition column names to the expressions that compute them. A partition (slice)
    is identified by its relative path, such as ``month=2026-09``. Partition values must be safe folder
    names, which ``folder_label`` ensures for free text. Rows keep all their original columns.

    ``sorted_by`` sets the row order across a partition's part files. ``part_by`` range-partitions the
    data evenly across tasks, splitting a table partition only where that value changes. Small partitions
    then get one file each, while large ones are written in parallel. If both are set, ``part_by`` must
    be consistent with the sort order. If neither is set, rows are written in arrival order.
    """

    folder: OutputFolder
    name: str
    file_format: FileFormat = PARQUET
    _: KW_ONLY
    sliced_by: Mapping[str, ColumnOrName] = field(default_factory=dict)
    sorted_by: Sequence[ColumnOrName] = ()
    part_by: ColumnOrName | None = None
    keeps_backups: bool = True

    @cached_property
    def path(self) -> ClusterPath:
        return self.folder.path / self.name

    def exists(self) -> bool:
        return self.state() != Commit()

    def state(self) -> Commit:
        """Return the latest commit or, if there is none, a state inferred from externally written files."""
        if commit := read_latest_commit(self.path):
            return commit
        partitions = (
            self._slices_in(self.path)
            if self.sliced_by or self.path.last("[!_.]*")
            else []
        )
        return Commit(slices=dict.fromkeys(partitions, ADOPTED_VERSION))

    def slices(self, depth: int | None = None) -> list[str]:
        """List the published partitions, optionally truncated to ``depth`` folder levels."""
        return _truncate_partition_paths(self.state().slices, depth)

    def folders(self, slices: Iterable[str] | None = None) -> list[str]:
        """Return the current data folders of the given partitions (all by default)."""
        return self._folders(self.state().slices, slices)

    def slices_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions that ``rows`` belong to, whether published or not."""
        return sorted(
            name for (name,) in rows.select(self._slice_name()).distinct().collect()
        )

    def flag_published(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a column indicating whether each row's partition is published."""
        partitions_df = self.folder.spark.createDataFrame(
            pa.table({"slice": pa.array(self.slices(), pa.string())})
        )
        return flag_matches(
            rows, partitions_df, {"slice": self._slice_name()}, flag_col
        )

    def read(
        self, schema: StructType | None = None, slices: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the published data. If ``slices`` is given, only those partitions are listed and scanned."""
        state = self.state()
        if state == Commit() and schema is None:
            raise InputError(f"there is no table {self.path}")
        folders = self._folders(state.slices, slices)
        if not folders and schema is None:
            schema = (
                _parse_schema_json(state.columns[max(state.columns)])
                if state.columns
                else self.read().schema
            )
        return self._read(folders, schema)

    def read_months(
        self, schema: StructType, months: Iterable[date] | None
    ) -> DataFrame:
        """Read the given month partitions at any nesting level, or all partitions if ``months`` is None."""
        selected = set(format_month_partitions(months))
        return self.read(
            schema,
            (
                None
                if months is None
                else (p for p in self.slices() if selected & {*p.split("/")})
            ),
        )

    def read_by_layout(
        self, slices: Iterable[str]
    ) -> tuple[list[DataFrame], list[str]]:
        """Return one DataFrame per distinct write schema among the given partitions, plus the adopted folders."""
        state, by_schema = self.state(), {}
        for name in filter_partitions(state.slices, slices):
            by_schema.setdefault(state.columns.get(state.slices[name]), {})[name] = (
                state.slices[name]
            )
        adopted = self._folders(by_schema.pop(None, {}))
        return [
            self._read(self._folders(versions), _parse_schema_json(schema))
            for schema, versions in by_schema.items()
        ], adopted

    def draft(self, run_name: str | None = None) -> StagedVersion:
        """Return the staged version of a named run, which may already be written, or a new one."""
        return StagedVersion(self, run_name)

    def stage(self, rows: DataFrame, also_empty: Iterable[str] = ()) -> StagedVersion:
        """Stage a new version. Partitions in ``also_empty`` get a schema-only file if they have no rows."""
        return self.draft().write(rows, also_empty)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``rows`` and return the data as stored."""
        staged = self.stage(rows)
        staged.publish()
        return staged.read()

    def replace_slices(
        self, rows: DataFrame, also_empty: Iterable[str] = ()
    ) -> list[str]:
        """Overwrite the partitions present in ``rows`` and return their names. Other partitions are unchanged."""
        return self.stage(rows, also_empty).publish_slices()

    def take_over(self, source: Table, slices: Iterable[str]) -> None:
        """Shallow-clone partitions from another table in the same output folder, without copying data."""
        state = self.state()
        source_versions = source.state().slices
        if cloned := {
            name: f"../{source.name}/{source_versions[name]}"
            for name in filter_partitions(source_versions, slices)
        }:
            write_commit(
                self.path,
                replace(state, number=state.number + 1, slices=state.slices | cloned),
            )

    def expired_backups(
        self, keep_count: int, partition: str = ROOT_PARTITION
    ) -> list[str]:
        """List the folders of all but the latest ``keep_count`` backups. Deletion is left to the storage owner."""
        backups = [
            self._folders(replaced, [partition])
            for _, replaced in sorted(self.state().backups.items())
        ]
        return [
            folder
            for backup in list(filter(None, backups))[: -keep_count or None]
            for folder in backup
        ]

    def unused_versions(self) -> list[str]:
        """List version folders not referenced by the table or a backup, including unpublished staged versions."""
        state = self.state()
        referenced = {
            version
            for partitions in (state.slices, *state.backups.values())
            for version in partitions.values()
        }
        return [
            f"{self.path}/{version}"
            for version in self.path.find(f"{VERSIONS_DIR}/*")
            if version not in referenced
        ]

    def _slice_name(self) -> Column:
        partition_cols = build_partition_columns(self.sliced_by)
        return concat_ws(
            "/",
            *(concat(lit(f"{name}="), value) for name, value in partition_cols.items()),
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        partition_cols = build_partition_columns(self.sliced_by)
        df = rows.withColumns(partition_cols)
        if self.part_by is None:
            return (
                df.orderBy(*partition_cols, *self.sorted_by) if self.sorted_by else df
            )
        repartitioned_df = df.repartitionByRange(
            estimate_task_count(rows), *partition_cols, self.part_by
        )
        return repartitioned_df.sortWithinPartitions(*partition_cols, *self.sorted_by)

    def _slices_in(self, folder: ClusterPath) -> list[str]:
        return (
            folder.find("/".join(f"{name}=*" for name in self.sliced_by))
            if self.sliced_by
            else [ROOT_PARTITION]
        )

    def _folders(
        self, versions: Mapping[str, str], slices: Iterable[str] | None = None
    ) -> list[str]:
        names = versions if slices is None else filter_partitions(versions, slices)
        return [
            f"{self.folder.path}/{posixpath.normpath(f'{self.name}/{versions[name]}/{name}')}"
            for name in names
        ]

    def _read(self, folders: list[str], schema: StructType | None) -> DataFrame:
        if not folders:
            return create_empty_df(self.folder.spark, schema)
        reader = self.folder.spark.read.options(
            recursiveFileLookup="true", **self.file_format.read_options
        )
        return reader.load(folders, self.file_format.name, schema)


class StagedVersion:
    """A table version that is written first and published later, in full or in part."""

    def __init__(self, table: Table, run_name: str | None):
        self.table = table
        self._run = run_name
        self._version = self._columns = None
        if (
            run_name
            and (manifest_path := table.path / "_drafts" / f"{run_name}.json").exists()
        ):
            self._version, self._columns = json.loads(
                manifest_path.read_text()
            ).values()

    @property
    def path(self) -> ClusterPath:
        return self.table.path / self._version

    def is_written(self) -> bool:
        return self._version is not None

    def is_published(self) -> bool:
        return self._version in self.table.state().columns

    def write(self, rows: DataFrame, also_empty: Iterable[str] = ()) -> StagedVersion:
        """Write ``rows`` to a new version folder. The version is recorded only after the write completes."""
        version = f"{VERSIONS_DIR}/{generate_version_id()}"
        self._save(
            self.table._laid_out(rows),
            self.table.path / version,
            list(self.table.sliced_by),
        )
        self._version, self._columns = version, rows.schema.json()
        self.add_empty(also_empty)
        if self._run:
            manifest = {"version": version, "columns": self._columns}
            write_json_atomically(
                self.table.path / "_drafts", f"{self._run}.json", manifest
            )
        return self

    def add_empty(self, slices: Iterable[str]) -> None:
        """Write a schema-only file for each of the given partitions that has no rows."""
        requested = set(slices)
        missing = (
            [self.path / name for name in sorted(requested.difference(self.slices()))]
            if requested
            else []
        )
        if missing:
            self._save(
                create_empty_df(self.path.spark, _parse_schema_json(self._columns)),
                missing[0],
                [],
            )
        for path in missing[1:]:
            missing[0].copy_to(path)

    def slices(self, depth: int | None = None) -> list[str]:
        return _truncate_partition_paths(self.table._slices_in(self.path), depth)

    def read(self, schema: StructType | None = None) -> DataFrame:
        return self.table._read(
            [str(self.path)], schema or _parse_schema_json(self._columns)
        )

    def publish(self, backup_at: datetime | bool | None = None) -> None:
        """Publish this version, replacing the whole table.

        The replaced data is recorded as a backup if the table keeps backups. To override that setting,
        pass the backup timestamp as ``backup_at``, or False to skip the backup.
        """
        self._commit(self.slices(), [ROOT_PARTITION], backup_at)

    def publish_slices(
        self,
        slices: Iterable[str] | None = None,
        retire: Iterable[str] = (),
        backup_at: datetime | bool | None = None,
    ) -> list[str]:
        """Publish the given staged partitions (all by default) and return their names.

        Published partitions in ``retire`` are dropped in the same commit, even if nothing replaces them.
        """
        staged = self.slices()
        selected = staged if slices is None else list(slices)
        if removed := [*selected, *retire]:
            self._commit(filter_partitions(staged, selected), removed, backup_at)
        return selected

    def _commit(
        self, added: list[str], removed: list[str], backup_at: datetime | bool | None
    ) -> None:
        keep_backup = self.table.keeps_backups if backup_at is None else backup_at
        backup_id = generate_version_id(backup_at) if keep_backup else None
        next_commit = self.table.state().followed_by(
            self._version, self._columns, added, removed, backup_id
        )
        write_commit(self.table.path, next_commit)

    def _save(
        self, rows: DataFrame, folder: ClusterPath, partition_cols: list[str]
    ) -> None:
        file_format = self.table.file_format
        if file_format.only_column:
            rows = rows.select(*partition_cols, file_format.only_column)
        is_unordered = not self.table.sorted_by and self.table.part_by is None
        writer = (
            writer_with_defaults(rows, _PARTITION_WRITER_SETTINGS)
            if partition_cols and is_unordered
            else rows.write
        )
        writer.options(**file_format.write_options).save(
            str(folder), file_format.name, partitionBy=partition_cols
        )


def unused_folders(spark: SparkSession, output: str) -> list[str]:
    """Print the version folders in an output folder that no table or backup references.

    The library never deletes data. Remove these only when no job is running and no interrupted run will be resumed.
    """
    folder = OutputFolder(spark, output)
    tables = (
        Table(folder, name.split("/")[0])
        for name in folder.path.find(f"*/{VERSIONS_DIR}")
    )
    unused = [version for table in tables for version in table.unused_versions()]
    print(*unused, sep="\n")
    return unused


def _truncate_partition_paths(slices: Iterable[str], depth: int | None) -> list[str]:
    return sorted({"/".join(name.split("/")[:depth]) for name in slices})


def _parse_schema_json(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))
