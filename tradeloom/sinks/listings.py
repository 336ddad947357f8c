"""CSV reports for manual review, such as skipped files, unmatched names and warnings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradeloom.formats import CSV
from tradeloom.functions.text import ColumnOrName
from tradeloom.sinks.outputs import OutputFolder, Table


def write_csv_report(
    folder: OutputFolder,
    name: str,
    df: DataFrame,
    order_by: Sequence[ColumnOrName] = (),
) -> None:
    """Publish a CSV report, replacing the previous run's. An empty report still has a header row."""
    Table(folder, name, CSV, sorted_by=order_by, keeps_backups=False).stage(
        df
    ).publish()
