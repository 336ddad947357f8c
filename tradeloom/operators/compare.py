"""Compare two versions of a table with no primary key. Comparisons are null-safe and ignore row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    equal_null,
    expr,
    greatest,
    lit,
    md5,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from tradeloom.execution import materialize
from tradeloom.functions.text import or_else
from tradeloom.operators.joins import anti_join, semi_join, lookup
from tradeloom.operators.ordering import with_row_number


def union_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union both versions, adding an ``is_new`` flag that identifies each row's source."""
    return old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )


def compare_totals(
    versions: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compare row counts and integer measure sums per group between ``draft`` (new) and ``production`` (old).

    A side with no rows reports 0. ``verdict`` is ``MATCH`` if all totals are equal, otherwise ``DIFF``.
    """
    metrics = {"rows": lit(1), **{name: or_else(name, 0) for name in measures}}
    side_conditions = {"draft": col("is_new"), "production": ~col("is_new")}
    sums = (
        F.sum(when(condition, metric).otherwise(0)).alias(f"{side}_{name}")
        for name, metric in metrics.items()
        for side, condition in side_conditions.items()
    )
    is_match = expr(
        " AND ".join(f"draft_{name} = production_{name}" for name in metrics)
    )
    return (
        versions.groupBy(*group_cols)
        .agg(*sums)
        .withColumn("verdict", when(is_match, "MATCH").otherwise("DIFF"))
    )


def count_rows_by_version(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``old_rows`` and ``new_rows`` for each distinct combination of ``columns``."""
    is_new = col("is_new")
    return versions.groupBy(*columns).agg(
        count_if(~is_new).alias("old_rows"), count_if(is_new).alias("new_rows")
    )


def diff_rows(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the combinations of ``columns`` whose row counts differ between the two versions."""
    return count_rows_by_version(versions, columns).filter("old_rows != new_rows")


def diff_columns(
    versions: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the values removed and added in each changed group, comparing each column independently.

    Rows common to both versions cancel out in every column, so only the differing rows are unpivoted.
    """
    delta = col("gain")
    changed = diff_rows(versions, [*group_cols, *columns]).select(
        *group_cols,
        expr("new_rows - old_rows AS gain"),
        *(col(name).cast("string") for name in columns),
    )
    return (
        changed.unpivot([*group_cols, "gain"], list(columns), "column_name", "value")
        .groupBy(*group_cols, "column_name", "value")
        .agg(F.sum(delta).alias("gain"))
        .groupBy(*group_cols, "column_name")
        .agg(
            F.sum(greatest(-delta, lit(0))).alias("lost_cells"),
            F.sum(greatest(delta, lit(0))).alias("gained_cells"),
        )
    )


def reconcile(
    versions: DataFrame,
    period_col: str,
    value_cols: Sequence[str],
    measure: str,
    compared_periods: Sequence[str],
) -> DataFrame:
    """Return each version's row count and sum of ``measure`` (one of ``value_cols``) per period.

    For ``compared_periods``, ``cell_diffs`` counts the mismatched cells after sorting both versions by
    ``value_cols`` and aligning them by row number, or is -1 if their row counts differ. One exact
    aggregation detects identical versions and row count mismatches; only the remaining periods are sorted.
    """
    is_compared = col(period_col).isin(*compared_periods)
    masked = versions.withColumns(
        {name: when(is_compared, col(name)) for name in value_cols if name != measure}
    )
    totals = (
        count_rows_by_version(masked, [period_col, *value_cols])
        .groupBy(period_col)
        .agg(
            F.sum("old_rows").alias("old_rows"),
            F.sum("new_rows").alias("new_rows"),
            F.sum(col("old_rows") * col(measure)).alias("old_total"),
            F.sum(col("new_rows") * col(measure)).alias("new_total"),
            bool_or(col("old_rows") != col("new_rows")).alias("differs"),
        )
    )
    totals = materialize(totals, "period-totals")
    periods_to_diff = totals.filter(
        is_compared & expr("differs AND old_rows = new_rows")
    )
    if periods_to_diff.isEmpty():
        totals = totals.withColumn("cell_diffs", lit(0).cast("bigint"))
    else:
        diff_counts = _count_cell_diffs(
            semi_join(versions, periods_to_diff, [period_col], null_matches=True),
            period_col,
            value_cols,
        )
        totals = lookup(totals, diff_counts, [period_col])
    cell_diffs = when(col("old_rows") != col("new_rows"), -1).otherwise(
        or_else("cell_diffs", 0)
    )
    return totals.withColumn("cell_diffs", when(is_compared, cell_diffs)).drop(
        "differs"
    )


def _count_cell_diffs(
    versions: DataFrame, period_col: str, value_cols: Sequence[str]
) -> DataFrame:
    numbered = with_row_number(
        versions.select(period_col, "is_new", *value_cols),
        [period_col, "is_new"],
        value_cols,
        "place",
    )
    old = numbered.filter("NOT is_new").select(
        period_col, "place", struct(*value_cols).alias("old")
    )
    new = numbered.filter("is_new").select(
        period_col, "place", struct(*value_cols).alias("new")
    )
    diff_count = sum(
        count_if(~equal_null(f"old.{name}", f"new.{name}")) for name in value_cols
    )
    return (
        old.join(new, [period_col, "place"])
        .groupBy(period_col)
        .agg(diff_count.alias("cell_diffs"))
    )


def compute_fingerprints(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's ``row_count`` and an order-independent ``fingerprint`` that is sensitive to duplicates.

    The fingerprint sums 120-bit row digests, so it takes one pass and shuffles only partial aggregates.
    """
    digest = md5(
        to_json(struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    )
    halves = (
        conv(substring("_digest", start, 15), 16, 10).cast("bigint")
        for start in (1, 16)
    )
    fingerprint = concat_ws(
        "-", *(F.sum(half.cast("decimal(28,0)")).cast("string") for half in halves)
    )
    digests = df.select(*group_cols, digest.alias("_digest"))
    return digests.groupBy(*group_cols).agg(
        count("*").alias("row_count"), fingerprint.alias("fingerprint")
    )


def has_same_rows(old: DataFrame, new: DataFrame) -> bool:
    """Return whether two DataFrames have the same columns and the same rows, including duplicates."""
    if sorted(old.dtypes) != sorted(new.dtypes):
        return False
    return (
        compute_fingerprints(old, [], new.columns).first()
        == compute_fingerprints(new, [], new.columns).first()
    )


def find_removed_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys present in the old version but missing from the new one."""
    return anti_join(
        old.select(*keys).distinct(),
        new.select(*keys).distinct(),
        keys,
        null_matches=True,
    )


def compute_ordered_fingerprints(
    df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    columns: Sequence[str],
    block_id: Column | None = None,
) -> DataFrame:
    """Return each group's ``row_count`` and an order-sensitive ``fingerprint`` of ``columns`` sorted by ``order``.

    Only row digests are sorted, and large groups are distributed across tasks. Passing ``block_id``
    (see ``with_row_number``) produces the same fingerprints with a single scan of the input.
    """
    row_json = to_json(struct(*columns))
    digests = df.select(*group_cols, order, sha2(row_json, 256).alias("cells"))
    return compute_fingerprints(
        with_row_number(digests, group_cols, [order], "place", block_id),
        group_cols,
        ["place", "cells"],
    )
