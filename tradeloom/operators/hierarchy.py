"""Roll up flat rows into hierarchical subtotals, and flatten indented outlines into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, grouping_id, lit, when

from tradeloom.functions.text import empty_to_null
from tradeloom.operators.ordering import forward_fill


def compute_subtotals(
    df: DataFrame,
    group_cols: Sequence[str],
    levels: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum the measures for every prefix of ``levels`` within each group.

    ``depth`` is the prefix length (0 for the group total), and deeper levels are null. The leaf level
    is pre-aggregated so that the grouping sets expand only the leaf totals, not every input row.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    grouping_sets = [[*group_cols, *levels[:depth]] for depth in range(len(levels) + 1)]
    depth = lit(len(levels)) - bit_count(grouping_id())
    leaf_totals = df.groupBy(*group_cols, *levels).agg(*sums)
    totals = leaf_totals.groupingSets(grouping_sets, *group_cols, *levels).agg(
        depth.alias("depth"), *sums
    )
    return totals.select(*group_cols, "depth", *levels, *measures)


def flatten_outline(
    lines: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    levels: Sequence[str],
) -> DataFrame:
    """Populate the ``levels`` columns with each outline line's own label and those of its ancestors.

    Each line has a 1-based ``depth`` and a non-empty ``label``. A line sets its own level and resets
    deeper ones, so a skipped level is null.
    """
    depth, label = col("depth"), col("label")
    # Null inherits the previous value. The empty string is never a label, so it is the sentinel for a reset.
    updates = {
        name: when(depth == level, label).when(depth < level, "")
        for level, name in enumerate(levels, 1)
    }
    filled = forward_fill(lines.withColumns(updates), group_cols, position_col, levels)
    return filled.withColumns({name: empty_to_null(name) for name in levels})
