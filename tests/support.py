"""Test helpers for building input folders and inspecting results and published files."""

import csv
import json
import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tradeloom.sources.schemas import INPUT_SCHEMAS

DEFAULT_TIMESTAMP = datetime(2026, 9, 25, 8)

_NON_NULL_DEFAULTS = {
    "order_reports": {"file_name": "report.csv", "landed_at": DEFAULT_TIMESTAMP},
    "shop_orders": {
        "shop": "KedaiMall",
        "file_name": "export.csv",
        "exported_ts": DEFAULT_TIMESTAMP,
    },
    "video_orders": {
        "shop": "Klip",
        "file_name": "2026-09-01.csv",
        "fetched_at": DEFAULT_TIMESTAMP,
    },
    "erp_orders": {"created_at": DEFAULT_TIMESTAMP},
    "distributor_rows": {
        "edition": "current",
        "source_file": "1. North Sell Through.xlsx",
        "sheet_name": "A",
    },
    "stored_files": {
        "folder": "unit1",
        "size_bytes": 1,
        "modified_at": DEFAULT_TIMESTAMP,
    },
}


class InputBuilder:
    """Writes input folders from lists of partial rows. Unspecified tables are empty."""

    def __init__(self, root: Path):
        self._root = root
        self._folders = 0
        self._next_id = 1

    def __call__(self, **tables) -> str:
        self._folders += 1
        folder = str(self._root / str(self._folders))
        self.add(folder, **{name: tables.get(name, []) for name in INPUT_SCHEMAS})
        return folder

    def add(self, folder: str, **tables) -> None:
        """Append one part file to each of the given tables."""
        for name, rows in tables.items():
            id_column = INPUT_SCHEMAS[name].names[0]
            filled_rows = [
                {id_column: n, **_NON_NULL_DEFAULTS.get(name, {}), **row}
                for n, row in enumerate(rows, self._next_id)
            ]
            self._next_id += len(filled_rows)
            write_part(Path(folder), name, filled_rows)


def write(folder: Path, relative_path: str, content: str | bytes) -> Path:
    path = folder / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return path


def write_part(folder: Path, table_name: str, rows: list[dict]) -> None:
    table_path = folder / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))
    pq.write_table(
        arrow_table, table_path / f"part-{len(list(table_path.iterdir())):03d}.parquet"
    )


def read_input_rows(folder, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def make_text_file_rows(
    feed: str, file_name: str, *lines: str, account: str = "RA1"
) -> list[dict]:
    return [
        {"feed": feed, "account": account, "file_name": file_name, "line_text": line}
        for line in lines
    ]


def values(df, *columns) -> list:
    """Collect the rows as sorted tuples, or as scalars if there is only one column."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def to_multiset(rows) -> Counter:
    """Return the rows as a multiset, with doubles rounded to 12 significant digits."""
    return Counter(
        tuple(
            (
                f"{value + 0.0:.12g}"
                if isinstance(value, float) and not math.isnan(value)
                else value
            )
            for value in row
        )
        for row in rows
    )


def run_sql(folder, query: str):
    """Run a DuckDB query against the tables in an input folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_equals_sql(df, folder, query: str) -> None:
    columns, expected_rows = run_sql(folder, query)
    actual = to_multiset(df.collect())
    expected = to_multiset(expected_rows)
    assert df.columns == columns
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def read_latest_commit(table_path: Path) -> dict | None:
    """Read the latest commit, if any, as an external reader would, without running any recovery."""
    commits = sorted(table_path.glob("_commits/[0-9]*.json"))
    return json.loads(commits[-1].read_text()) if commits else None


def published_partitions(folder: Path) -> dict[Path, Path] | None:
    """Where the files are of each slice below a table's folder, or below a path such as ``orders/month=2026-09``."""
    for table_path in (folder, *folder.parents):
        if commit := read_latest_commit(table_path):
            locations = {
                table_path / name: table_path / version / name
                for name, version in commit["slices"].items()
            }
            return {
                name.relative_to(folder): location
                for name, location in locations.items()
                if name.is_relative_to(folder)
            }
    return None


def list_backups(table_path: Path) -> list[Path]:
    backups = sorted(read_latest_commit(table_path)["backups"].items())
    return [
        table_path / version / name
        for _, partitions in backups
        for name, version in partitions.items()
    ]


def published_tables(output: Path) -> list[str]:
    return sorted(
        table_path.name
        for table_path in output.glob("*")
        if read_latest_commit(table_path)
    )


def list_part_files(folders: Path | list[Path]) -> list[Path]:
    if isinstance(folders, Path):
        partitions = published_partitions(folders)
        folders = [folders] if partitions is None else partitions.values()
    return [path for folder in folders for path in sorted(folder.rglob("part-*"))]


def list_published_folders(folder: Path) -> list[str]:
    partitions = published_partitions(folder)
    if partitions is None:
        return sorted(path.name for path in folder.glob("[!_]*") if path.is_dir())
    return sorted({name.parts[0] for name in partitions})


def read_published_text(folder: Path) -> str:
    return "".join(path.read_bytes().decode() for path in list_part_files(folder))


def read_published_csv(folder: Path) -> list[dict]:
    rows = []
    for path in list_part_files(folder):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_published_column(folder: Path, column: str) -> list:
    """Return the sorted values of a column in a published Parquet table, bypassing tradeloom's readers."""
    column_values = [
        value
        for path in list_part_files(folder)
        for value in pq.ParquetFile(path).read([column])[column].to_pylist()
    ]
    return sorted(column_values, key=lambda value: (value is not None, value))


def read_latest_report(output: Path, job: str) -> dict:
    return json.loads(
        sorted((output / "_reports" / job).glob("[0-9]*.json"))[-1].read_text()
    )


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def drop_column_from_last_file(folder: str, table_name: str, column: str) -> str:
    """Drop a column from a table's last part file to simulate a faulty upload."""
    last_file = max((Path(folder) / f"{table_name}.parquet").iterdir())
    pq.write_table(pq.read_table(last_file).drop_columns(column), last_file)
    return folder
