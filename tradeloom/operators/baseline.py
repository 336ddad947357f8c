"""Validate each run in a series against the most recent run that passed validation.

Each result depends on the earlier ones, but the series does not need a single sequential scan. If any
run in a period passes, the run with the highest count also passes, and later results are independent
of the period's opening baseline. A period can therefore be treated as one run that is validated by its
``peak`` and, if it passes, sets the baseline to its ``closing`` value. Runs are aggregated into days
and days into years, then the baselines are propagated back down. Group size is bounded by the runs in
a day or the days in a year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    col,
    collect_list,
    element_at,
    inline,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    when,
    year,
    zip_with,
)

from tradeloom.functions.text import or_else
from tradeloom.operators.joins import match


def validate_run_counts(
    runs: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    count_col: str,
    tolerance_percent: int,
) -> DataFrame:
    """Add ``baseline``, the count of the previous clean run, and a ``clean`` flag to each run.

    A run is clean if its count is positive and at most ``tolerance_percent`` below its baseline, if any.
    """
    positive_count = when(col(count_col) > 0, col(count_col).cast("bigint"))
    steps = runs.select(
        *series_keys,
        col(time_col).alias("at"),
        positive_count.alias("peak"),
        positive_count.alias("closing"),
        struct("*").alias("run"),
    )
    time_grains = [to_date("at"), year("at"), lit("all")]
    baselined = _with_baselines(steps, series_keys, time_grains, tolerance_percent)
    is_clean = _is_within_tolerance(col("peak"), col("baseline"), tolerance_percent)
    return baselined.select("run.*", "baseline", is_clean.alias("clean"))


def _is_within_tolerance(
    count: Column, baseline: Column, tolerance_percent: int
) -> Column:
    return or_else(
        count * 100 >= or_else(baseline, 0) * (100 - tolerance_percent), False
    )


def _with_baselines(
    steps: DataFrame,
    series_keys: Sequence[str],
    time_grains: Sequence[Column],
    tolerance_percent: int,
) -> DataFrame:
    """Add the ``baseline`` in effect before each step by aggregating over successively coarser ``time_grains``."""

    def update_baseline(baseline: Column, step: Column) -> Column:
        return when(
            _is_within_tolerance(step["peak"], baseline, tolerance_percent),
            step["closing"],
        ).otherwise(baseline)

    null_baseline = lit(None).cast("bigint")
    step = struct(*(name for name in steps.columns if name not in series_keys))
    grouped = (
        steps.select(*series_keys, time_grains[0].alias("at"), step.alias("step"))
        .groupBy(*series_keys, "at")
        .agg(sort_array(collect_list("step")).alias("steps"))
    )
    if time_grains[1:]:
        closing = aggregate("steps", null_baseline, update_baseline)
        periods = grouped.select(
            *series_keys,
            "at",
            array_max("steps.peak").alias("peak"),
            closing.alias("closing"),
        )
        opening_baselines = _with_baselines(
            periods, series_keys, time_grains[1:], tolerance_percent
        )
        grouped = match(
            grouped,
            opening_baselines.select(*series_keys, "at", "baseline"),
            [*series_keys, "at"],
            null_matches=True,
        )
    else:
        grouped = grouped.withColumn("baseline", null_baseline)
    baselines = aggregate(
        "steps",
        array("baseline"),
        lambda acc, step: array_append(acc, update_baseline(element_at(acc, -1), step)),
    )
    prior_baselines = F.slice(baselines, 1, size("steps"))
    baselined_steps = zip_with(
        "steps",
        prior_baselines,
        lambda step, baseline: step.withField("baseline", baseline),
    )
    return grouped.select(*series_keys, inline(baselined_steps))
