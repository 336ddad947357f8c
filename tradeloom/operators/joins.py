"""Join a large fact table (left) to a smaller dimension or aggregate table (right).

No broadcast hints are used. The planner broadcasts a table only when its size is below
``spark.sql.autoBroadcastJoinThreshold``; otherwise both sides are shuffled and adaptive query execution
(AQE) splits skewed partitions. The planner overestimates the size of aggregates over large tables, so
``materialize`` them first to get accurate size statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tradeloom.execution import materialize
from tradeloom.functions.text import ColumnOrName, as_column

# Column names shared by both sides, or a mapping from right column name to left expression.
JoinKeys = Sequence[str] | Mapping[str, ColumnOrName]

# Target number of left rows per salt bucket in a salted semi join.
HOT_KEY_ROWS = 100_000
# Target number of right rows per salt bucket in a many-to-many join.
SIDE_PART_ROWS = 100


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    null_matches: bool = False,
    prunable: bool = False,
) -> DataFrame:
    """Left join the non-key columns of ``right``. Unmatched rows get nulls; multiple matches fan out.

    If ``prunable`` is set, Spark eliminates the join and the scan of ``right`` when none of those columns
    are used downstream. This requires ``right`` to be aggregated by the join keys and ``null_matches=False``.
    """
    return _join(left, right, on, "left", null_matches, prunable)


def match(
    left: DataFrame, right: DataFrame, on: JoinKeys, null_matches: bool = False
) -> DataFrame:
    """Inner join ``left`` to ``right``. Like ``lookup``, but drops unmatched rows."""
    return _join(left, right, on, "inner", null_matches)


def semi_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, null_matches: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose join key exists in ``right``."""
    return _join(left, right.select(*on), on, "left_semi", null_matches)


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str], null_matches: bool = False
) -> DataFrame:
    """Inner join like ``match``, salting keys that may have many rows on both sides.

    AQE detects skew only in a join's input, so it misses keys with a large output fan-out. The right
    rows of each key are split into salt buckets, and its left rows are replicated for each bucket.
    """
    counts = right.groupBy(*on).count()
    right, left = _add_salt(
        right, left, counts, _key_expressions(on), SIDE_PART_ROWS, right.columns
    )
    return _join(left, right, [*on, "_salt"], "inner", null_matches)


def salted_semi_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    row_id: str,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Run a salted, null-safe ``semi_join``. ``right`` must provide each key's left row count as ``count``.

    The counts identify hot keys without another scan. Their left rows are salted by ``row_id`` into a
    number of buckets proportional to the count, and their right rows are replicated for each bucket.
    The ``also_on`` columns must also match, but are not part of the key that ``count`` refers to.
    """
    right = materialize(right.select(*on, *also_on, "count"), "counted-keys")
    keys = _key_expressions(on)
    left, right = _add_salt(left, right, right, keys, HOT_KEY_ROWS, [row_id])
    return semi_join(
        left, right, {**keys, **_key_expressions([*also_on, "_salt"])}, True
    ).drop("_salt")


def anti_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, null_matches: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose join key does not exist in ``right``."""
    return _join(left, right.select(*on), on, "left_anti", null_matches)


def flag_matches(
    left: DataFrame, right: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true if the row's join key exists in ``right``. Keys in ``right`` must be unique."""
    return lookup(left, right.select(*on, lit(True).alias(flag_col)), on).fillna(
        False, [flag_col]
    )


def update_on_match(
    left: DataFrame, right: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Update matching rows of ``left`` with the values from ``right``, including nulls.

    ``flag_col`` marks the rows that matched. Keys in ``right`` must be unique.
    """
    update_cols = [name for name in right.columns if name not in on]
    joined = lookup(left, right.select(*on, struct(*update_cols).alias("_update")), on)
    is_matched = isnotnull("_update")
    values = {
        name: when(is_matched, col("_update")[name]).otherwise(col(name))
        for name in update_cols
    }
    return joined.withColumns({**values, flag_col: is_matched}).drop("_update")


def _key_expressions(on: JoinKeys) -> Mapping[str, ColumnOrName]:
    return on if isinstance(on, Mapping) else {name: name for name in on}


def _add_salt(
    to_split: DataFrame,
    to_replicate: DataFrame,
    counts: DataFrame,
    keys: Mapping[str, ColumnOrName],
    bucket_size: int,
    hash_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both DataFrames, using ``ceil(count / bucket_size)`` salt buckets per key."""
    hot_keys = counts.filter(col("count") > bucket_size).select(
        *keys, ceil(col("count") / bucket_size).alias("_salt")
    )
    hot_keys = materialize(hot_keys, "hot-keys")
    n_buckets = coalesce("_salt", lit(1))
    return (
        lookup(to_split, hot_keys, keys, null_matches=True).withColumn(
            "_salt", pmod(xxhash64(*hash_cols), n_buckets)
        ),
        lookup(to_replicate, hot_keys, list(keys), True).withColumn(
            "_salt", explode(sequence(lit(0), n_buckets - 1))
        ),
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str,
    null_matches: bool,
    prunable: bool = False,
) -> DataFrame:
    """Join using null-safe equality in all cases, which forces a separate shuffle of ``right``.

    Without that shuffle, Spark cannot split a skewed partition when ``right`` comes directly from an
    aggregation on the join key.
    """
    keys = _key_expressions(on)
    left_keys = {
        f"_fact_{name}": as_column(expression) for name, expression in keys.items()
    }
    right_aliases = {name: f"_side_{name}" for name in keys}
    if not null_matches:
        right = right.filter(" AND ".join(f"{name} IS NOT NULL" for name in keys))
    condition = expr(" AND ".join(f"_fact_{name} <=> _side_{name}" for name in keys))
    if prunable and not null_matches:
        # Spark needs a plain equality to prove that unique right keys cannot duplicate left rows.
        condition &= expr(" AND ".join(f"_fact_{name} = _side_{name}" for name in keys))
    joined = left.withColumns(left_keys).join(
        right.withColumnsRenamed(right_aliases), condition, how
    )
    return joined.drop(*left_keys, *right_aliases.values())
