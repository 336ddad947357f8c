"""Merge a batch into a partitioned table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tradeloom.execution import materialize, scratch_scope
from tradeloom.operators.choosing import keep_latest_version
from tradeloom.operators.joins import anti_join, semi_join
from tradeloom.sinks.outputs import Table

# Takes the existing rows of the affected partitions and the batch; returns the partitions' new contents.
MergeStrategy = Callable[[DataFrame, DataFrame], DataFrame]


def merge_batch(
    table: Table,
    batch: DataFrame,
    merge: MergeStrategy,
    moving_keys: Sequence[str] = (),
    listed: DataFrame | None = None,
) -> list[str]:
    """Merge a batch in a single commit and return the partitions written. ``merge`` must be idempotent.

    If a key's rows can move between partitions, pass its columns as ``moving_keys``. Only those columns
    of the table are then scanned to find the partitions holding the batch's keys, which are also rewritten.

    The batch is materialized to determine its keys and partitions unless ``listed`` is given: a small
    DataFrame with just the batch's combinations of the moving keys and the partition source columns.
    """
    with scratch_scope():
        if listed is None:
            batch = listed = materialize(batch, "batch", read_with=table.folder.spark)
        partitions = []
        if table.exists():
            affected_df = listed
            if moving_keys:
                keys_df = materialize(
                    listed.select(*moving_keys).distinct(), "batch-keys"
                )
                affected_df = listed.union(
                    semi_join(
                        table.read(listed.schema),
                        keys_df,
                        moving_keys,
                        null_matches=True,
                    )
                )
            partitions = table.slices_of(affected_df)
        return table.stage(
            merge(table.read(batch.schema, partitions), batch)
        ).publish_slices(retire=partitions)


def upsert_by_key(
    keys: Sequence[str], listed: DataFrame | None = None
) -> MergeStrategy:
    """Return a strategy that upserts the batch, replacing existing rows with the same keys.

    Pass the batch's keys as ``listed`` to avoid scanning the batch a second time.
    """
    return lambda existing_df, batch: batch.unionByName(
        anti_join(
            existing_df,
            batch.select(*keys).distinct() if listed is None else listed,
            keys,
            null_matches=True,
        )
    )


def upsert_latest_version(
    keys: Sequence[str], version_cols: Sequence[str], row_id_col: str
) -> MergeStrategy:
    """Return a strategy that keeps all rows of each key's latest version, regardless of batching or arrival order."""
    upsert = upsert_by_key([row_id_col])
    return lambda existing_df, batch: keep_latest_version(
        upsert(existing_df, batch), keys, version_cols, row_id_col
    )
