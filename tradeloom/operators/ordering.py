"""Order-dependent operations that scale to groups of any size.

A standard window processes a whole group in one task. These prefix scans split each group into blocks
of consecutive positions, reduce each block to one row, scan those rows, and seed each block with the
result of the preceding blocks. A task holds at most one block of a group, or one row per block, at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from tradeloom.execution import materialize
from tradeloom.functions.text import ColumnOrName, or_else
from tradeloom.operators.joins import match

BLOCK_BITS = 14


def get_block_id(position: ColumnOrName) -> Column:
    """Return the block id for an integer position. Each block spans 2 ** ``BLOCK_BITS`` positions."""
    return shiftright(position, BLOCK_BITS)


def forward_fill(
    df: DataFrame, group_cols: Sequence[str], position_col: str, columns: Sequence[str]
) -> DataFrame:
    """Replace each null in ``columns`` with the last preceding non-null value in its group.

    ``position_col`` must be a non-null integer column that is unique within each group.
    """
    return _prefix_scan(
        df,
        group_cols,
        position_col,
        columns,
        reduce_block=lambda name: max_by(
            name, when(isnotnull(name), col(position_col))
        ),
        accumulate=lambda name: last(name, ignorenulls=True),
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    amount: Column,
    name: str,
) -> DataFrame:
    """Add the column ``name`` with the cumulative sum of ``amount`` per group, including the current row.

    ``position_col`` must be a non-null integer column that is unique within each group.
    """
    return _prefix_scan(
        df.withColumn(name, amount),
        group_cols,
        position_col,
        [name],
        reduce_block=F.sum,
        accumulate=F.sum,
    )


def _prefix_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    columns: Sequence[str],
    reduce_block: Callable[[str], Column],
    accumulate: Callable[[str], Column],
) -> DataFrame:
    with_block_ids = df.withColumn("_block", get_block_id(position_col))
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Each block's seed row has a null position, so it sorts first and can be filtered out afterwards.
    seed_rows = (
        with_block_ids.groupBy(*group_cols, "_block")
        .agg(*(reduce_block(name).alias(name) for name in columns))
        .withColumns(
            {name: accumulate(name).over(preceding_blocks) for name in columns}
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_block_ids.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns({name: accumulate(name).over(running_window) for name in columns})
        .filter(isnotnull(position_col))
        .drop("_block")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    block_id: Column | None = None,
) -> DataFrame:
    """Add the column ``name`` with the 1-based row number within each group, sorted by ``order``.

    Rows are range-partitioned, sorted and materialized with their position in the partition, which
    keeps the sampled range boundaries stable across retries. Partition offsets are then derived from
    the partition row counts. If ``group_cols`` is empty, rows are numbered globally.

    Range sampling evaluates the input an extra time. To avoid this, pass a ``block_id`` that is
    non-decreasing in ``order``, such as ``get_block_id`` of a position. Groups are then split by block.
    """
    if block_id is None:
        sorted_df = df.orderBy(*group_cols, *order)
        partition_id = spark_partition_id()
    else:
        sorted_df = df.repartition(*group_cols, block_id).sortWithinPartitions(
            *group_cols, *order
        )
        partition_id = block_id
    index_cols = {"_partition": partition_id, "_place": monotonically_increasing_id()}
    indexed = materialize(sorted_df.withColumns(index_cols), "sorted")
    partition_keys = [*group_cols, "_partition"]
    partition_stats = indexed.groupBy(*partition_keys).agg(
        count("*").alias("_rows"), F.min("_place").alias("_first_place")
    )
    if group_cols or block_id is not None:
        preceding = (
            Window.partitionBy(*group_cols)
            .orderBy("_partition")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset = or_else(F.sum("_rows").over(preceding), 0) - col("_first_place")
        offsets = materialize(
            partition_stats.select(*partition_keys, offset.alias("_offset")), "offsets"
        )
        with_offsets = match(indexed, offsets, partition_keys, null_matches=True)
    else:
        with_offsets = indexed.withColumn(
            "_offset", get(_partition_offsets(partition_stats), "_partition")
        )
    return with_offsets.select(*df.columns, expr("_place + _offset + 1").alias(name))


def _partition_offsets(partition_stats: DataFrame) -> Column:
    """Return an array literal with one offset per partition. Its size is independent of the row count."""
    offsets, rows_before = [], 0
    for partition_id, row_count, first_row_id in sorted(partition_stats.collect()):
        offsets += [rows_before - first_row_id] * (partition_id + 1 - len(offsets))
        rows_before += row_count
    return from_json(lit(json.dumps(offsets)), "array<bigint>")
