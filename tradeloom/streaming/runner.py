"""Run streaming queries with exactly-once table writes, by appending or by merging into partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tradeloom.formats import PARQUET
from tradeloom.operators.shaping import create_empty_df
from tradeloom.sinks.merges import MergeStrategy, merge_batch
from tradeloom.sinks.outputs import OutputFolder, Table


def run_streams(*writers: DataStreamWriter, every_seconds: int | None = None) -> None:
    """Run streaming queries concurrently until all terminate. If one fails, the others are stopped.

    A query's state partition count is fixed to the shuffle partition count of the session that first starts it.
    """
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def build_append_writer(
    rows: DataFrame, folder: OutputFolder, name: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table.

    Spark's metadata log in the table directory records each micro-batch's files once they are fully written.
    """
    return (
        rows.writeStream.format(PARQUET.name)
        .options(
            **PARQUET.write_options,
            path=str(folder.path / name),
            checkpointLocation=_progress(folder, name),
        )
        .partitionBy(*partition_by)
    )


def read_appended(folder: OutputFolder, name: str, schema: StructType) -> DataFrame:
    path = folder.path / name
    return (
        folder.spark.read.schema(schema).parquet(str(path))
        if path.exists()
        else create_empty_df(folder.spark, schema)
    )


def build_merge_writer(
    rows: DataFrame,
    table: Table,
    merge_strategy: MergeStrategy,
    then: Callable[[list[str]], object] | None = None,
    moving_keys: Sequence[str] = (),
) -> DataStreamWriter:
    """Build a writer that merges each micro-batch, or its updated aggregates, into the affected partitions.

    The ``then`` callback receives those partition names so it can refresh derived data. After an
    interruption Spark replays the last micro-batch, which is safe because ``merge_batch`` is idempotent.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        affected_partitions = merge_batch(table, batch_df, merge_strategy, moving_keys)
        if then and affected_partitions:
            then(affected_partitions)

    checkpoint_location = _progress(table.folder, table.name)
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(write_batch)
    )


def _progress(folder: OutputFolder, name: str) -> str:
    return str(folder.path / "_progress" / name)
