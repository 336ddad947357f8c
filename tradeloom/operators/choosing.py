"""Per-key deduplication and top-N selection. Ordering is always explicit and never depends on input order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    min_by,
    row_number,
    sort_array,
    struct,
)

from tradeloom.functions.text import ColumnOrName
from tradeloom.operators.joins import salted_semi_join


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order: ColumnOrName = "row_id"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order``. Null is treated as a key value.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(min_by(struct(*value_cols), order).alias("_first"))
        .select(*keys, "_first.*")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first ``count`` rows for each key, with a 1-based ``position`` column.

    Spark also applies the limit before the shuffle, so each task emits at most ``count`` rows for a hot key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= count)


def collect_examples(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    order: str,
    count: int,
    separator: str,
    name: str,
) -> DataFrame:
    """Concatenate the first ``count`` values for each key into the string column ``name``."""
    examples = sort_array(collect_list(struct("position", value_col)))[value_col]
    return (
        top_n_per_key(df, keys, [order], count)
        .groupBy(*keys)
        .agg(array_join(examples, separator).alias(name))
    )


def keep_latest_version(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    row_id: str = "row_id",
) -> DataFrame:
    """Return all rows with the latest version for each key, comparing ``version_cols`` from left to right."""
    latest = df.groupBy(*keys).agg(
        F.max(struct(*version_cols)).alias("_newest"), F.count("*").alias("count")
    )
    return salted_semi_join(
        df,
        latest.select(*keys, "_newest.*", "count"),
        keys,
        row_id,
        also_on=version_cols,
    )
